"""A large, reproducible score table for load tests of the reports.

One row per student and course: students are ``stu_<id>`` with a gender and
an age fixed per student, and each takes every course once with a score
from 0 to 100. Every value comes from the first 8 hex digits of an MD5 over
the seed, the field and the key, so the table is the same at any partition
count and can be rebuilt in any SQL engine that has ``md5``.

The work is spread by ``spark.range``: each task generates its own students,
and a student's courses come from ``explode`` over the course list, so no
task holds more than its share and nothing is joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Genders written by the generator.
GENDERS = ("男", "女")
#: Ages written by the generator: 18 to 22.
AGES = tuple(str(a) for a in range(18, 23))


def _draw(seed: int, field: str, *keys: Column) -> Column:
    """A number in [0, 2**32) from md5(seed|field|keys...)."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(field), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def generate_grades(
    spark: SparkSession, n_students: int, courses: Sequence[str], seed: int = 0, partitions: int | None = None
) -> DataFrame:
    """A typed score table of ``n_students * len(courses)`` rows."""
    ids = spark.range(0, n_students, numPartitions=partitions) if partitions else spark.range(0, n_students)
    student = F.col("id")

    def pick(values: Sequence[str], field: str) -> Column:
        position = (_draw(seed, field, student) % len(values) + 1).cast("int")
        return F.element_at(F.array(*[F.lit(v) for v in values]), position)

    people = ids.select(
        student,
        F.concat(F.lit("stu_"), student.cast("string")).alias("name"),
        pick(GENDERS, "gender").alias("gender"),
        pick(AGES, "age").alias("age"),
    )
    taken = people.withColumn("course", F.explode(F.array(*[F.lit(c) for c in courses])))
    score = (_draw(seed, "score", F.col("id"), F.col("course")) % 101).cast("int")
    return taken.select("course", "name", score.alias("score"), "gender", "age")
