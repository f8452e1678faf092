"""Incremental ingest: each run takes the landings that earlier runs have not.

The folder of a store holds two Parquet tables that are only appended to:
``lines``, every ingested line split and typed, with the invalid ones in a
partition of their own; and ``landings``, the record of ingested landings,
which is written last.

What is current is a query: the lines of each file's newest recorded landing,
one per offset. So a file that lands again replaces its older rows, even with
an empty copy. A run that stopped before it recorded its landings leaves lines
that nobody sees; the next run takes those landings again, and no row doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gradewise.operators.ranges import part_count
from gradewise.plans.ingest import IngestCounts, is_quarantined, quarantined_rows, typed_rows
from gradewise.plans.storage import job_stages, join_path, path_exists
from gradewise.sources.lines import current_rows, typed_fields, unique_rows

LANDINGS_SCHEMA = "file STRING, landed_at TIMESTAMP"
STORED_SCHEMA = (
    "file STRING, landed_at TIMESTAMP, offset BIGINT, line STRING, n_fields INT, course STRING, name STRING, "
    "score STRING, gender STRING, age STRING, score_value INT, quarantined BOOLEAN"
)
#: Fewest and most lines that one task sorts and writes, about: small runs leave few files, large ones need no more memory.
LINES_PER_TASK = (100_000, 250_000)


def stored_lines(lines: DataFrame) -> DataFrame:
    """Lines split and typed, as the tables of current lines keep them; only invalid ones keep their whole text."""
    split = typed_fields(lines.select("file", "landed_at", "offset", "line"))
    return split.withColumn("quarantined", is_quarantined()).withColumn("line", F.when(F.col("quarantined"), F.col("line")))


def score_table(current: DataFrame) -> DataFrame:
    """The typed score table over current stored lines."""
    return typed_rows(current.where("not quarantined"))


def quarantine(current: DataFrame) -> DataFrame:
    """The current lines whose score is present but invalid."""
    return quarantined_rows(current.where("quarantined"))


def _recorded(spark: SparkSession, store: str) -> DataFrame:
    path = join_path(store, "landings")
    if not path_exists(spark, path):
        return spark.createDataFrame([], LANDINGS_SCHEMA)
    return spark.read.schema(LANDINGS_SCHEMA).parquet(path)


def current_store_lines(spark: SparkSession, store: str) -> DataFrame:
    """The current lines of a store, for :func:`score_table`, :func:`quarantine` and the reports."""
    path = join_path(store, "lines")
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORED_SCHEMA)
    return current_rows(spark.read.schema(STORED_SCHEMA).parquet(path), _recorded(spark, store))


def pending_landings(spark: SparkSession, landings: DataFrame, lines: DataFrame, store: str) -> DataFrame:
    """The landings in the log or among the lines that the store has not recorded, with ``n_lines``, copies included."""
    logged = landings.select("file", "landed_at", F.lit(0).alias("n_lines"))
    loaded = lines.select("file", "landed_at", F.lit(1).alias("n_lines"))
    offered = logged.unionByName(loaded).groupBy("file", "landed_at").agg(F.sum("n_lines").alias("n_lines"))
    return offered.join(_recorded(spark, store), ["file", "landed_at"], "left_anti")


def lines_of(pending: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of the ``pending`` landings, which should be written down already.

    Their range of landing times, as exact microseconds, becomes a filter that
    reaches the scan of ``lines``, so a run over a table in the order of
    landings reads its new part only. Their ``n_lines`` give the number of
    tasks, so the lines need not be counted first.
    """
    micros = F.unix_micros("landed_at")
    first, last, n_lines = pending.agg(F.min(micros), F.max(micros), F.sum("n_lines")).first()
    within = F.col("landed_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
    new = lines.where(within).join(pending, ["file", "landed_at"], "left_semi").select("file", "landed_at", "offset", "line")
    fewest, most = LINES_PER_TASK
    return unique_rows(new, max(1, min(part_count(new), n_lines // fewest), -(-n_lines // most)))


def ingest_new_landings(spark: SparkSession, landings: DataFrame, lines: DataFrame, store: str) -> IngestCounts:
    """One run: append the lines of all landings that the store lacks, then record these landings.

    ``landings`` is the landing log and ``lines`` the score lines; a landing
    may be in either. A run with nothing new writes nothing.
    """
    with job_stages(spark) as stage:
        pending = stage(pending_landings(spark, landings, lines, store))
        if pending.isEmpty():
            return IngestCounts(read=0, written=0, quarantined=0)
        observed = Observation()
        new = stored_lines(lines_of(pending, lines)).observe(
            observed, F.count(F.lit(1)).alias("read"), F.count_if("quarantined").alias("quarantined")
        )
        new.write.mode("append").partitionBy("quarantined").parquet(join_path(store, "lines"))
        pending.select("file", "landed_at").write.mode("append").parquet(join_path(store, "landings"))
        counts = observed.get
    return IngestCounts(read=counts["read"], written=counts["read"] - counts["quarantined"], quarantined=counts["quarantined"])
