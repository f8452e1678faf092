"""Publishable results on a table made up for the test."""

import uuid

from pyspark.sql import functions as F

from gradewise.plans import exam_reports

SCHEMA = "course STRING, name STRING, score INT, gender STRING, age STRING"


def test_rounds_blank_and_withhold(spark, scratch):
    rows = [("a", f"n{i}", i, "f", "20") for i in range(3)]  # enough names: unchanged
    rows += [("a", "n0", None, "f", "20")]
    rows += [("a", f"m{i}", i, "f", str(30 + i)) for i in range(2)] + [("a", "m9", 1, "f", None)]  # three ages: blanked
    rows += [("a", "x", 5, "m", "20"), ("a", "y", 5, None, "20"), ("a", "z", 5, None, None), ("a", None, 5, "m", "20")]  # gender too
    rows += [("b", "x", 1, "m", "20")] * 9 + [("b", "y", 1, "m", "20")]  # two names: withheld
    rows += [(None, f"n{i}", i, "m", "20") for i in range(3)]
    root = f"{scratch}/publication-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/exam_results.parquet")
    assert exam_reports.write_public_results(spark, root, f"{root}/public", k=3) == {"unchanged": 7, "blanked": 7, "withheld": 10}
    public = spark.read.parquet(f"{root}/public")
    assert public.columns == ["course", "gender", "age", "score"]
    groups = {tuple(r)[:3]: r.n for r in public.groupBy("course", "gender", "age").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert groups == {("a", "f", "20"): 4, ("a", "f", None): 3, ("a", None, None): 4, (None, "m", "20"): 3}
