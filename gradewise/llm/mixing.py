"""Mix documents so that the tokens of each domain reach their target weights.

Documents belong to domains softly: a naive Bayes classifier, counted from a
table of labelled rows, gives each document a posterior over the domains. Each
document then gets a rate, how often it is used. Projected gradient descent
finds nonnegative rates whose expected tokens per domain match the targets in
the least-squares sense. Every step is one sum over all documents; only these
sums, one number per domain, reach the driver. All work is done by SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.session import staged

#: Labelled rows the classifier is counted from at most (chosen by a hash of their doc_id), and words it knows.
MOST_ROWS, MOST_WORDS = 20_000, 4_000
#: Words of one text are no independent evidence: a text counts as so many words at most.
EVIDENCE = 20
STEPS, CLOSE = 40, 1e-4
#: Share of tokens for each language of the documents.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def _words(text: Column) -> Column:
    return F.split(F.translate(text, "\n\r\t", "   "), " ", -1)


def word_table(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``word`` and ``s0``, ``s1``, ...: how much each word speaks for each domain, for the commonest words.

    ``labelled`` has ``doc_id`` and ``domain``. One label of a doc_id counts.
    """
    chosen = (
        labelled.where(F.col("domain").isin(*domains) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("domain").alias("domain"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MOST_ROWS)
    )
    words = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("domain", F.explode(_words(F.col("text"))).alias("word")).where("word != ''")
    counts = words.groupBy("word").agg(*(F.count(F.when(F.col("domain") == d, 1)).alias(f"n{i}") for i, d in enumerate(domains)), F.count(F.lit(1)).alias("n"))
    known = staged(counts.orderBy(F.desc("n"), "word").limit(MOST_WORDS))
    totals = known.agg(*(F.coalesce(F.sum(f"n{i}"), F.lit(0)) for i in range(len(domains)))).first()
    return known.select("word", *(F.log((F.col(f"n{i}") + 0.5) / (totals[i] + 0.5 * MOST_WORDS)).alias(f"s{i}") for i in range(len(domains))))


def posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``doc_id``, ``tokens`` (words between white space) and ``p0``, ``p1``, ...: the posterior of each domain.

    One row per doc_id: repeated rows, and all rows without doc_id, are taken
    as one document. Without a known word all domains are equally likely.
    """
    table = word_table(docs, labelled, domains)
    scores = [f"s{i}" for i in range(len(domains))]
    every = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode_outer(_words(F.col("text"))).alias("word"))
    sums = (
        every.join(F.broadcast(table), "word", "left")  # at most MOST_WORDS rows
        .groupBy("doc_id")
        .agg(F.count(F.when(F.col("word") != "", 1)).alias("tokens"), F.count("s0").alias("known"), *(F.coalesce(F.sum(s), F.lit(0.0)).alias(s) for s in scores))
    )
    weight = F.least(F.lit(1.0), EVIDENCE / F.greatest("known", F.lit(1)))
    highest = F.greatest(*scores) if len(scores) > 1 else F.col("s0")
    likely = sums.select("doc_id", "tokens", *(F.exp((F.col(s) - highest) * weight).alias(s) for s in scores))
    whole = sum((F.col(s) for s in scores), F.lit(0.0))
    return likely.select("doc_id", "tokens", *((F.col(s) / whole).alias(f"p{i}") for i, s in enumerate(scores)))


def document_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``doc_id``, ``tokens``, ``posterior`` (map of domains) and ``rate`` of every document.

    The rates bring each domain's expected share of tokens to its weight. The
    total is the least at which no domain has to shrink, so rates are about 1
    or more. Domains without any labelled row take no part.
    """
    labels = labelled.where(F.col("domain").isin(*weights)).select("domain").distinct().collect()  # as many as weights
    domains = sorted({r.domain for r in labels} or weights)
    table = staged(posteriors(docs, labelled, domains))
    share = [F.col("tokens") * F.col(f"p{i}") for i in range(len(domains))]
    has = [s or 0.0 for s in table.agg(*map(F.sum, share)).first()]
    least = 1e-9 * max(sum(has), 1.0)
    total = max((h / weights[d] for h, d in zip(has, domains, strict=True) if h > least and weights[d] > 0), default=0.0)
    used = sum(weights[d] for h, d in zip(has, domains, strict=True) if h > least)
    total *= used  # weights of the domains that take part add up to one
    targets = [weights[d] / used * total if h > least else h for h, d in zip(has, domains, strict=True)]
    rate, sums = F.lit(1.0), has
    for _ in range(STEPS):
        # Gradient of the squared misses, each over the domain's own tokens; a document's step is for one token.
        misses = [(s - t) / h if h > least else 0.0 for s, t, h in zip(sums, targets, has, strict=True)]
        if max(map(abs, misses), default=0.0) < CLOSE:
            break
        rate = F.greatest(F.lit(0.0), rate - sum((F.col(f"p{i}") * m for i, m in enumerate(misses)), F.lit(0.0)))
        sums = [s or 0.0 for s in table.agg(*(F.sum(rate * s) for s in share)).first()]
    posterior = F.create_map(*(c for i, d in enumerate(domains) for c in (F.lit(d), F.col(f"p{i}"))))
    return table.select("doc_id", "tokens", posterior.alias("posterior"), rate.alias("rate"))


def copies(rate: Column, doc_id: Column) -> Column:
    """A whole number of uses, at least one, whose mean over documents is ``rate``."""
    chance = F.pmod(F.xxhash64(doc_id, F.lit("uses")), F.lit(1_000_000)) / 1_000_000
    return F.greatest(F.lit(1), F.floor(rate + chance)).cast("int")


def mixed(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``docs`` with every row as often as its rate says, at least once."""
    rates = document_rates(docs, labelled, weights)
    uses = rates.select(F.col("doc_id").alias("rated"), copies(F.col("rate"), F.col("doc_id")).alias("uses"))
    row = docs.select(F.struct("*").alias("doc"))
    joined = row.join(uses, F.col("doc.doc_id").cast("long").eqNullSafe(F.col("rated")))
    return joined.select("doc", F.explode(F.sequence(F.lit(1), F.col("uses")))).select("doc.*")


def languages(docs: DataFrame) -> DataFrame:
    """The documents whose language is known, as labelled rows."""
    return docs.select("doc_id", F.col("lang").alias("domain"))


def mixing_rates(spark: SparkSession, tables: str) -> DataFrame:
    """How often to use each document so that languages reach their target weights."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return document_rates(docs, languages(docs), LANGUAGE_WEIGHTS).withColumn("uses", copies(F.col("rate"), F.col("doc_id")))
