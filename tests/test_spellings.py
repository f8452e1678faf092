"""One spelling for each course and name, and how hard courses are, on tables made up for the tests."""

import os
import random
import unicodedata
import uuid

import pytest

from gradewise.operators import spellings
from gradewise.plans import exam_reports
from tests.oracle import normalise

SCHEMA = "course STRING, name STRING, score INT, gender STRING, age STRING"


def test_the_commonest_spelling_wins_and_stays(spark, scratch):
    zoe = unicodedata.normalize("NFD", "Zoë")
    rows = [
        ("Art", "Zoë", 1, None, "20"), ("Art", "Zoë", 1, None, "20"), (" art　", zoe, None, "女", None), ("ART", "zoë ", 2, "女", "20"),
        ("a rt", "Zoe", 3, "", ""), (None, None, 4, None, None), ("", " ", 5, None, None), (" ", "", 6, None, None), ("b", "X", 1, "", ""), ("B", "x", 1, "", ""),
    ]
    want = [
        ("Art", "Zoë", 1, None, "20"), ("Art", "Zoë", 1, None, "20"), ("Art", "Zoë", None, "女", None), ("Art", "Zoë", 2, "女", "20"),
        ("a rt", "Zoe", 3, "", ""), (None, None, 4, None, None), ("", "", 5, None, None), ("", "", 6, None, None), ("B", "X", 1, "", ""), ("B", "X", 1, "", ""),
    ]
    root = os.path.join(scratch, f"spellings-{uuid.uuid4().hex[:8]}")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/exam_results.parquet")
    exam_reports.write_unified_spellings(spark, root, f"{root}/unified", f"{root}/replaced")
    unified = spark.read.parquet(f"{root}/unified")
    assert sorted(map(str, map(normalise, unified.collect()))) == sorted(map(str, want))
    assert spellings.replaced_spellings(unified, "course").count() == spellings.replaced_spellings(unified, "name").count() == 0
    replaced = {(r.column_name, r.spelling): (r.replacement, r.n_rows) for r in spark.read.parquet(f"{root}/replaced").collect()}
    assert replaced["course", " art　"] == ("Art", 1) and replaced["name", zoe] == ("Zoë", 1) and len(replaced) == 8
    with pytest.raises(FileExistsError):
        exam_reports.write_unified_spellings(spark, root, f"{root}/unified", f"{root}/replaced2")
