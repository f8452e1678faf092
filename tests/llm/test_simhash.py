"""SimHash groups against comparing every pair of fingerprints."""

import random

from gradewise.llm import simhash

SCHEMA = "doc_id long, text string, code string, id int"


def invented(n: int, seed: int = 1) -> list[tuple]:
    """Made-up texts for the test: random words, near copies with one word changed, copies, empties and a null."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefg", k=4)) for _ in range(400)]
    rows, texts = [], []
    for i in range(n):
        if texts and rng.random() < 0.5:
            text = list(rng.choice(texts))
            text[rng.randrange(len(text))] = rng.choice(words)
        else:
            text = rng.choices(words, k=rng.choice([1, 2, 3, 60, 200]))
        texts.append(text)
        rows.append((i * 3, " ".join(text), "x", 1))
    return [*rows, (n * 3 + 1, None, "x", 1), (n * 3 + 2, " \n", None, None), (n * 3 + 3, "", None, None), (-5, "ONE two  three", "x", 2), (-6, "one Two\tthree", "x", 2)]


def brute_force(rows: list[tuple], limit: int) -> dict[int, int]:
    code = {r[0]: simhash.simhash((r[1] or "").encode()) for r in rows}
    root = {i: i for i in code}
    changed = True
    while changed:
        changed = False
        for a in code:
            for b in code:
                if (code[a] ^ code[b]).bit_count() <= limit and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_groups_match_all_pairs(spark):
    rows = invented(300)
    for limit in (3, 5):
        found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), limit=limit).collect()
        assert {r.doc_id: r.component_id for r in found} == brute_force(rows, limit)
        assert len(found) == len(rows)


def test_blocks_of_a_large_bucket_lose_no_group(spark, monkeypatch):
    rows = invented(300, seed=2)
    whole = simhash.links_in_buckets
    monkeypatch.setattr(simhash, "links_in_buckets", lambda r, near: whole(r, near, block=5))
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_force(rows, 3)


def test_fingerprint_is_the_majority_of_standard_hashes(spark):
    from pyspark.sql import functions as F

    text = "Ünder the old Bridge a river runs"
    words = "Ünder the old bridge a river runs".split()
    hashes = [r[0] % 2**64 for r in spark.createDataFrame([(" ".join(words[i : i + 3]),) for i in range(5)], "s string").select(F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash.simhash(text.encode()) == want
    assert simhash.simhash(b" \t\n") == 0


def test_plan_loses_no_pair_and_prefers_wider_keys_for_more_codes():
    import numpy as np

    for n in (100, 10**6, 10**10):
        both = np.full((64, 64), n / 4)
        np.fill_diagonal(both, n / 2)
        plan = simhash.probing_plan(n, both, 3)
        assert sum(t + 1 for _, t in plan) == 4
        assert len({b for part, _ in plan for b in part}) == sum(len(part) for part, _ in plan)
    assert len(plan) < 4


def test_one_row_per_group_stays(spark):
    rows = [(3, "a b c d", "x", 1), (1, "a b c d", "x", 1), (1, "a b c d", "x", 1), (None, "a b c d", "x", 1), (7, "q r s t u", None, None)]
    kept = simhash.one_per_group(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 7]
    assert kept.columns == ["doc_id", "text", "code", "id"]
    assert simhash.one_per_group(spark.createDataFrame([], SCHEMA)).count() == 0
