"""Collocations against a count of every phrase, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from gradewise.llm import phrases


def brute_force(rows, least, top):
    counts, total = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top,wider", [(5, 2), (30, 2), (2000, 16)])
def test_matches_a_count_of_every_phrase(spark, monkeypatch, top, wider):
    monkeypatch.setattr(phrases, "WIDER", wider)
    rng = random.Random(top)
    words = ["the", "The", "of", "a", "ab", "b", "b", "é", "River", "blue", "x y", "zoo", "new", "york", "city"]
    fixed = ["new york city hall", "zoo zoo zoo", "the river", "of the blue é"]
    rows = []
    for i in range(300):
        text = "".join((rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words)) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(rng.randrange(40)))
        rows.append((text, rng.choice(["en", "de", None]), i, "x"))
    rows += [(None, "en", 1, "x"), ("", None, 1, "x"), ("one two " * 9000, "long", 1, "x"), rows[0], rows[0], ("only once", "rare", 1, "x")]
    docs = spark.createDataFrame(rows, "text string, lang string, n long, phrase string").repartition(5)
    found = phrases.collocations(docs, 12, top)
    assert sorted(map(tuple, found.collect())) == brute_force([r[:2] for r in rows], 12, top)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
