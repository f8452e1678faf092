"""Removed passages against a search of every 50 bytes in all earlier documents."""

import random
from hashlib import sha256

import pytest

from gradewise.llm import repeated_passages as rp


def brute_force(rows: list[tuple]) -> list[tuple]:
    texts = [(d, (t or "").encode()) for d, t, *_ in rows]
    first: dict[bytes, int] = {}
    for d, t in texts:
        for i in range(len(t) - 49) if d is not None else ():
            first[t[i : i + 50]] = min(d, first.get(t[i : i + 50], d))
    out = []
    for d, t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - 49) if d is not None else ():
            if first[t[i : i + 50]] < d:
                gone[i : i + 50] = [True] * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((d, len(t), sum(gone), spans, sha256(bytes(b for b, g in zip(t, gone, strict=True) if not g)).hexdigest()))
    return sorted(out, key=str)


def invented(seed: int) -> list[tuple]:
    """Made-up texts for the test, pieced together from shared passages, with changed letters and odd rows."""
    rng = random.Random(seed)
    letters = "abcdefghij é你 "
    passages = ["".join(rng.choices(letters, k=rng.choice([30, 49, 50, 51, 80, 300]))) for _ in range(12)]
    rows = []
    for i in range(150):
        text = "".join(rng.choice(passages) if rng.random() < 0.6 else "".join(rng.choices(letters, k=rng.randrange(90))) for _ in range(rng.randrange(6)))
        if text and rng.random() < 0.3:
            at = rng.randrange(len(text))
            text = text[:at] + "X" + text[at + 1 :]
        rows.append((i * 2 - 20, text, 1, "x"))
    return [*rows, rows[7], (None, passages[-1] * 2, 1, None), (900, None, None, "x"), (901, "", 1, "x"), (902, "a" * 400, 1, "x"), (903, "a" * 300, 1, "x"), (904, "\0" * 70, 1, "x"), (905, "\0" * 70 + "a" * 49, 1, "x")]


@pytest.mark.parametrize("held", [rp.HELD, 1])
def test_matches_a_search_of_every_passage(spark, held):
    rows = invented(held)
    found = rp.removed_passages(spark.createDataFrame(rows, "doc_id long, text string, place int, key string"), held)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows)


def test_kept_texts_keep_their_columns(spark):
    rows = [(1, "first " + "passage " * 9, 5, "x"), (2, "passage " * 9 + "second", 6, None)]
    found = rp.without_repeats(spark.createDataFrame(rows, "doc_id long, text string, place int, key string"))
    assert found.columns == ["doc_id", "text", "place", "key"]
    assert sorted(map(tuple, found.collect())) == [rows[0], (2, "second", 6, None)]
    assert rp.without_repeats(found.limit(0)).count() == 0
