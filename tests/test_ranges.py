"""Rows dealt to parts by bounds of their key."""

from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from gradewise.operators.ranges import key_bounds, part_of


@pytest.mark.parametrize("n", [0, 1, 2, 7, 8, 1000])
def test_parts_are_the_places_among_the_bounds(spark, n):
    bounds = [3 * i - 20 for i in range(n)]
    keys = spark.range(-25, 3 * n, 1, 2).withColumn("part", part_of(F.col("id"), bounds))
    assert all(r["part"] == bisect_right(bounds, r["id"]) for r in keys.collect())


def test_parts_join_and_count(spark):
    table = spark.range(0, 10_000).withColumn("key", -(F.col("id") % 97))
    dealt = table.withColumn("part", part_of(F.col("key"), key_bounds(table, "key", 8)))
    sizes = dealt.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    joined = dealt.join(F.broadcast(sizes), "part")
    assert joined.count() == 10_000 and sizes.agg(F.max("n")).first()[0] < 3_000
