"""Operators that prepare text for language-model training.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions,
followed by the query that applies it to a folder of tables. Nothing else in
the library imports this subpackage.
"""
