"""The quality classifier on labels that it has not seen; the texts are made up for the test."""

import random

import numpy as np

from gradewise.llm import quality


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(8)
    plain, junk = ([f"{kind}{i}" for i in range(40)] for kind in ("word", "junk"))
    rows = [(i, " ".join(rng.choice(junk if i % 3 == 0 and rng.random() < 0.4 else plain) for _ in range(60))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(600)], "doc_id long, quality int")
    found = [r for r in quality.quality_scores(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect() if r.held_out]
    good, bad = ([r.score for r in found if (r.doc_id % 3 != 0) == label] for label in (True, False))
    assert len(good) > 50 and len(bad) > 25
    assert np.mean([g > b for g in good for b in bad]) > 0.95  # random scores would give a half
