"""Results that can be published without anyone being recognised.

Names go. A student could still be found by a rare age or gender in a course,
so these are blanked until at least ``k`` names share what is left; results that
too few names share even then are withheld.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a result is published with, in order of preference. The rest is blanked.
KEPT = (("course", "gender", "age"), ("course", "gender"), ("course",))


def _key(*columns: str) -> Column:
    """Columns compared as one, so that null is a value like any other."""
    return F.struct(*columns)


def publication_levels(g: DataFrame, k: int = 5) -> DataFrame:
    """Per course, gender and age that occurs: ``blanked``, the number of blanked columns, null if withheld.

    In each of three rounds, the results still left are grouped by what would
    be published, and groups with ``k`` distinct names (null isn't one) are
    taken. A null gender or age has nothing to show and waits for the round
    that blanks it. All results of one course, gender and age share their
    fate, so only distinct names are counted, never collected.
    """
    names = g.select(_key(*KEPT[0]).alias("group"), "name").distinct()
    groups, taken = names.select("group").distinct(), []
    for blanked, kept in enumerate(KEPT):
        shown = _key(*(f"group.{name}" for name in kept))
        left = names
        for earlier in taken:
            left = left.join(earlier, "group", "left_anti")
        left = left.where(F.forall(F.array(*(F.col(f"group.{name}") for name in kept[1:])), lambda value: value.isNotNull()) if kept[1:] else F.lit(True))
        large = left.groupBy(shown.alias("shown")).agg(F.count_distinct("name").alias("n")).where(F.col("n") >= k)
        found = left.select("group", shown.alias("shown")).distinct().join(large, "shown", "left_semi")
        taken.append(found.select("group", F.lit(blanked).alias("blanked")))
    fates = taken[0].unionByName(taken[1]).unionByName(taken[2])
    return groups.join(fates, "group", "left").select("group", "blanked")


def published(g: DataFrame, levels: DataFrame) -> DataFrame:
    """The rows of ``g`` that can be published, repeats kept: course, gender, age, score."""
    rows = g.withColumn("group", _key(*KEPT[0])).join(levels.where("blanked is not null"), "group")
    gender, age = F.when(F.col("blanked") < 2, F.col("gender")), F.when(F.col("blanked") < 1, F.col("age"))
    return rows.select("course", gender.alias("gender"), age.alias("age"), "score")
