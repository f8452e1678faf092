"""Tables dealt to tasks in the order of a key, with bounds read once from all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST = -(2**63)


def part_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def key_bounds(df: DataFrame, key: str, parts: int) -> list[int]:
    """At most ``parts - 1`` rising values of the long column ``key`` that cut all rows into parts of about one size."""
    shares = [i / parts for i in range(1, parts)]
    if not shares:
        return []
    found = df.agg(F.percentile_approx(key, F.array(*map(F.lit, shares)), F.lit(max(10_000, 20 * parts)))).first()[0]
    return sorted(set(found or []))


def part_of(key: Column, bounds: list[int]) -> Column:
    """The number of bounds up to ``key``: equal keys share a part, and parts follow the order of the key.

    A binary search, so the cost per row grows with the logarithm of the number of parts.
    """
    if not bounds:
        return F.lit(0)
    # One text literal, which is folded into an array once, keeps the plan small with tens of thousands of bounds.
    rising = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<long>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))))
    # The key goes along in the state: Spark misplaces filters on lambda functions that read other columns.
    begin = F.struct(F.lit(0).alias("at"), key.cast("long").alias("key"))

    def search(state: Column, step: Column) -> Column:
        at = F.when(F.get(rising, state["at"] + step - 1) <= state["key"], state["at"] + step).otherwise(state["at"])
        return F.struct(at.alias("at"), state["key"].alias("key"))

    return F.aggregate(steps, begin, search, lambda state: state["at"])
