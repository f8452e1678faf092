"""Exam-score analytics on Spark.

The library turns landed score files into typed score tables and computes the
score reports over them with Spark's built-in DataFrame operators:

- ``gradewise.sources``: readers for the score tables and the "current lines"
  view (latest landing of each file, loader redeliveries removed).
- ``gradewise.functions``: column expressions for the fixed five-field line
  layout and strict integer scores.
- ``gradewise.operators``: the six reports and their variants, data-quality
  and profiling queries, and the key-tab-value text rendering.
- ``gradewise.plans``: runnable jobs over a folder of tables (ingest, the
  incremental store, text report writers).
- ``gradewise.streaming``: Structured Streaming versions that keep the typed
  table and the reports current as files land.
"""

__version__ = "0.1.0"
