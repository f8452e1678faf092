"""One spelling for each course and student name.

Spellings that differ only in case, in white space at their ends or in
Unicode form are one group, and all rows get the group's commonest spelling.
Spark has no function for Unicode composition, so the distinct spellings, not
the rows, go through Python once.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: The code points with the Unicode property White_Space.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def canonical(spelling: str) -> str:
    """What the spellings of one group have in common."""
    return unicodedata.normalize("NFC", spelling).strip(WHITE_SPACE).lower()


@F.pandas_udf(StringType())
def _canonical(spellings: pd.Series) -> pd.Series:
    return spellings.map(canonical)


def replaced_spellings(df: DataFrame, column: str) -> DataFrame:
    """The spellings in ``column`` that are not their group's commonest: spelling, replacement, n_rows.

    Ties go to the smallest spelling by UTF-8 bytes.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("n_rows"))
    commonest = Window.partitionBy("group").orderBy(F.desc("n_rows"), "spelling")
    return (
        counts.withColumn("group", _canonical("spelling"))
        .withColumn("replacement", F.first("spelling").over(commonest))
        .where("spelling <> replacement")
        .select("spelling", "replacement", "n_rows")
    )


def with_replaced(df: DataFrame, column: str, replaced: DataFrame) -> DataFrame:
    """``df`` with the spellings of ``column`` replaced; all else stays, nulls and repeated rows too.

    ``replaced`` is joined from the right of an outer join. Spark sends it to
    every task if its measured size allows, and else can split the rows of a
    frequent spelling over several tasks.
    """
    new = replaced.select(F.col("spelling").alias("_spelling"), "replacement")
    joined = df.join(new, F.col(column) == F.col("_spelling"), "left")
    return joined.withColumn(column, F.coalesce("replacement", column)).select(*df.columns)


def unified_spellings(df: DataFrame, columns: tuple[str, ...] = ("course", "name")) -> DataFrame:
    """``df`` with one spelling for each group in each of ``columns``."""
    unified = df
    for column in columns:
        unified = with_replaced(unified, column, replaced_spellings(df, column))
    return unified
