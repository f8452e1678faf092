"""Each text operator on small made-up tables: nulls, empty and long texts, repeats, clashing columns, no rows."""

import math
import random
from hashlib import sha256

import numpy as np

from gradewise.llm import edit_fingerprints, mixing, permutation_index, quality, toxicity
from gradewise.llm.main_text import extract_text, main_text

SCHEMA = "doc_id long, text string, lang string, word string, score double, place int"


def invented(n: int = 80) -> list[tuple]:
    rng = random.Random(5)
    words = {"en": "the of and to house river".split(), "de": "der die und das haus fluss".split()}
    rows = []
    for i in range(n):
        lang = rng.choice(["en", "de"])
        text = rng.choices(words[lang], k=rng.randrange(5, 80))
        if i % 3 == 0:  # insults made up for the test
            text[2] = "bozobozo"
        rows.append((i, " ".join(text), lang, "x", 1.0, 1))
    return [*rows, (n, None, None, None, None, None), (n + 1, "", "en", "x", 1.0, 1), (n + 2, "the river " * 9000, "en", "x", 1.0, 1), rows[4], (None, "no id", "en", "x", 1.0, 1)]


def test_edited_fingerprints_follow_the_definition(spark):
    rows = invented()
    found = edit_fingerprints.edited_fingerprints(spark.createDataFrame(rows, SCHEMA)).collect()
    order = sorted(((d, t or "") for d, t, *_ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    want = []
    for (doc_id, text), (_, follower) in zip(order, [*order[1:], order[0]], strict=True):
        quarter = len(text) // 4
        want.append((doc_id, len(text), sha256((text[: len(text) - quarter] + follower[:quarter]).encode()).hexdigest()))
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in found), key=str) == sorted(want, key=str)
    assert all(0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1 for r in found)
    assert edit_fingerprints.edited_fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0


def test_alike_documents_share_a_group(spark):
    rng = random.Random(6)
    base = ["".join(rng.choices("abcdefghij ", k=600)) for _ in range(20)]
    rows = [(i, t, "x", "x", 1.0, 1) for i, t in enumerate([*base, *(t[:300] + "!" + t[300:] for t in base), base[0]])]
    group = {r.doc_id: r.group for r in edit_fingerprints.alike_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(group[i] == group[i + 20] for i in range(20)) and group[0] == group[40]
    assert len(set(group.values())) == 20


def test_classifiers_take_any_rows(spark):
    docs = spark.createDataFrame(invented(400), SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 != 0), int(i % 3 == 0)) for i in range(400)] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    found = toxicity.toxicity_scores(docs, labels).collect()
    assert len(found) == 405
    known = [r for r in found if r.held_out and r.doc_id < 400]
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in known]) > 0.95
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.where("text like '%bozobozo%'").count() == 0
    for scores in (toxicity.toxicity_scores, quality.quality_scores):
        assert all(0 <= r.score <= 1 for r in scores(docs, labels.limit(0)).collect())
        assert scores(docs.limit(0), labels).count() == 0
    assert len(quality.quality_scores(docs, labels).collect()) == 405


def test_rates_meet_the_weights(spark):
    docs = spark.createDataFrame(invented(), SCHEMA)
    found = mixing.document_rates(docs, mixing.languages(docs), {"en": 0.5, "de": 0.5, "xx": 0.2}).collect()
    total = {d: sum(r.tokens * r.rate * r.posterior[d] for r in found) for d in ("en", "de")}
    assert math.isclose(total["en"], total["de"], rel_tol=0.01)
    assert min(r.rate for r in found) > 0.9
    mixed = mixing.mixed(docs, mixing.languages(docs), {"en": 0.5, "de": 0.5})
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert mixing.document_rates(docs.limit(0), mixing.languages(docs), {"en": 1.0}).count() == 0


def test_nearest_against_every_distance(spark):
    rng = np.random.default_rng(8)
    vectors = [*rng.normal(size=(300, 8)).tolist(), [1.0] * 8, [1.0] * 8, None, [0.0] * 8, [math.nan] * 8, [None] * 8, [math.inf] * 8]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, pivots string")
    found = permutation_index.nearest(table, table.where("vec_id % 50 = 0"), k=5).collect()
    sound = np.array(vectors[:302])
    hits = 0
    for q in range(0, 302, 50):
        away = np.sqrt(((sound - sound[q]) ** 2).sum(axis=1))
        away[q] = np.inf
        near = {r.vec_id: r for r in found if r.query_id == q}
        assert sorted(r.rank for r in near.values()) == [1, 2, 3, 4, 5]
        assert all(math.isclose(r.score, away[i]) for i, r in near.items())
        hits += len(near.keys() & set(np.argsort(away, kind="stable")[:5].tolist()))
    assert hits >= 0.9 * 35
    assert next(r.vec_id for r in found if r.query_id == 300 and r.rank == 1) == 301
    assert permutation_index.nearest(table.limit(0), table).count() == 0


def test_few_exact_comparisons_find_most_neighbours():
    rng = np.random.default_rng(9)
    v = rng.normal(size=(4000, 32))
    pivots, hits = v[:512], 0
    files = permutation_index.InvertedFiles(v, pivots)
    for q in range(600, 700):
        visited = np.argsort(((pivots - v[q]) ** 2).sum(axis=1))[: permutation_index.VISITED]
        best = files.best(visited, 400)
        assert len(best) == 400 and best[0] == q
        hits += len(set(np.argsort(((v - v[q]) ** 2).sum(axis=1))[1:11]) & set(best))
    assert hits >= 900


def test_article_text_without_what_surrounds_it(spark):
    page = """<html><head><title>T</title></head><body><header><p>Site, of news.</p></header><div class="side menu"><a href=x>Home</a></div>
    <div id=content><h2>Head</h2><p>Some long text, with a <a href="a>b">link</a>&nbsp;in it &amp;
    more.<p>Second <b>one</b>, too.<script>if (a</p>b) "x"</script></div><form><p>Your name, please.</form>
    <div class="comments"><p>I like this, really.</p></div><ul><li><a href=1>One</a><li><a href=2>Two</a></ul><!-- no --></body>"""
    text = "Head\nSome long text, with a link in it & more.\nSecond one, too."
    assert main_text(page) == text
    rows = [(1, "u", page), (1, "u", page), (2, None, None), (None, "v", ""), (3, "w", "<p>a < b"), (4, "w", "<" * 5000)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in found][:4] == [text, text, "", ""] and len(found) == 6
