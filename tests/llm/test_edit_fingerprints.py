"""Fingerprints tell edited copies from other texts, and their groups are those of a comparison of all pairs."""

import random

from gradewise.llm.edit_fingerprints import fingerprints, grouped_fingerprints, likeness


def edited(text: str, edits: int, rng: random.Random) -> str:
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "x", "yz"]) + text[at + 1 :]
    return text


def test_likeness_falls_with_edits():
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcdefghijklmnop ", k=2000)) for _ in range(40)]
    own = fingerprints(texts)

    def mean(edits):
        changed = fingerprints([edited(t, edits, rng) for t in texts])
        return sum(map(likeness, own, changed)) / len(texts)

    few, many = mean(2), mean(200)
    others = sum(map(likeness, own, own[1:])) / (len(own) - 1)
    assert fingerprints(texts) == own
    assert few > 0.8 and few > many + 0.2 and others < 0.1


def test_groups_are_those_of_all_pairs(spark):
    rng = random.Random(2)
    base = ["".join(rng.choices("abcdefghijklmnop ", k=rng.randrange(300, 900))) for _ in range(25)]
    texts = [*base, *(edited(t, k % 5, rng) for k, t in enumerate(base)), *(edited(t, 9, rng) for t in base), None, "", "a", base[3]]
    rows = [(1000 - i, t, "x") for i, t in enumerate(texts)] + [(None, base[5], "x"), (7, "only one like this", "x"), (7, "only one like this", "x")]
    found = grouped_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, group string")).collect()
    assert len(found) == len(rows)

    known = [(d, t or "") for d, t, _ in rows if d is not None]
    prints = fingerprints([t for _, t in known])
    group = {d: d for d, _ in known}
    for i, (a, _) in enumerate(known):
        for j, (b, _) in enumerate(known[:i]):
            if likeness(prints[i], prints[j]) >= 0.8 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    alone = {r.group for r in found if r.doc_id is None}
    same = {r.doc_id for r in found if r.group in alone}
    assert 995 in same  # the row without doc_id repeats this text
    assert {r.doc_id: r.group for r in found if r.doc_id not in same | {None}} == {d: g for d, g in group.items() if d not in same}
    assert len(set(group.values())) < len(group) - 20
    assert grouped_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
