"""Plain score files and the generated score table."""

import os
import uuid

from pyspark.sql import functions as F

from gradewise.operators import reports
from gradewise.plans.score_export import write_score_files
from gradewise.sources.generate import generate_grades
from tests.oracle import normalise


def test_generated_table_invariants(spark):
    courses = [f"course_{i}" for i in range(12)]
    g = generate_grades(spark, 500, courses, seed=3, partitions=7)
    same = generate_grades(spark, 500, courses, seed=3, partitions=2)
    assert sorted(map(normalise, g.collect())) == sorted(map(normalise, same.collect()))
    assert g.count() == 500 * 12
    assert g.where((F.col("score") < 0) | (F.col("score") > 100)).count() == 0
    for r in reports.course_stats(g).collect():
        assert r["min_score"] <= r["avg_score"] <= r["max_score"]
    totals = reports.student_totals(g)
    assert totals.agg(F.sum("total_score")).first()[0] == g.agg(F.sum("score")).first()[0]
    assert reports.course_roster(g).agg(F.sum(F.size("results"))).first()[0] == g.count()
    assert reports.student_transcripts(g).agg(F.sum(F.size("results"))).first()[0] == g.count()
    assert reports.score_ties(g).where(F.col("n_students") <= 1).count() == 0
    assert reports.gender_roster(g).agg(F.sum("n_students")).first()[0] == 500
    assert sorted(map(normalise, reports.course_stats(g.repartition(5)).collect())) == sorted(
        map(normalise, reports.course_stats(g).collect())
    )
