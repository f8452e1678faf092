"""The whole pipeline on a few documents made up for the test."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch):
    rng = random.Random(9)
    words = [f"{a}{b}{c}" for a in "bdfklm" for b in "aeiou" for c in ("", "n", "st", "r")]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    passage = text(40)
    rows = [(i, text(rng.randrange(60, 120)), rng.choice(["en", "de"])) for i in range(200)]
    toxic = range(0, 200, 4)  # insults made up for the test
    rows = [(i, f"{t} you bozobozo you bozobozo {text(10)}" if i in toxic else t, lang) for i, t, lang in rows]
    rows += [(201, rows[1][1], "en"), (203, f"{text(60)} {passage}", "de"), (205, f"{text(60)} {passage} {text(30)}", "de"), (207, None, None), (209, "", "en")]
    root = f"{scratch}/pipeline"
    docs = spark.createDataFrame([(i, t, lang, f"source {i % 3}", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")

    kept = docs
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, root)
        assert kept.columns == docs.columns
        seen[name] = {r.doc_id: r.text for r in kept.collect()}
    assert len(seen["toxicity"].keys() & set(toxic)) <= 2 and len(seen["toxicity"]) >= 150
    assert 1 in seen["near_duplicates"] and 201 not in seen["near_duplicates"]
    assert passage in seen["repeated_passages"][203] and passage not in seen["repeated_passages"][205]
    assert seen["mixing"].keys() == seen["repeated_passages"].keys()

    pieces = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in pieces} == seen["mixing"].keys()
    assert all(0 < r.length <= 1024 and r.offset + r.length <= 1024 for r in pieces)
