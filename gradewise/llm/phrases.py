"""Collocations: phrases whose words stand together far more often than chance, for each language.

A phrase's score compares how often it occurs with how often its two parts do;
of all places to cut it, the one with the lowest score counts. Counting every
phrase would take a shuffle of several times the text, so phrases grow from
their first word, the most promising ones first:

- No phrase scores more than 1000 n / f, with n words in the language and f
  occurrences of its first word, because it occurs at most as often as what
  follows the first word. Rare first words bound the score least.
- The frontier is opened from rare to frequent first words, in rounds. In each,
  pairs are counted, and only frequent pairs grow further.
- A language is settled when no phrase that starts with an unopened word can
  reach the lowest score of its best phrases. Ties count as reaching it.

What may grow is told to the tasks by bit maps of a fixed size. A phrase that is
let through by chance costs a row and is counted like the others, so results
are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.llm.batches import Rolling, mixed, text_bytes, text_slices
from gradewise.plans.storage import job_stages
from gradewise.session import staged

#: Longest phrase, in words.
LONGEST = 5
#: How much more frequent first words may be in each round than in the one before.
WIDER = 16
#: Bits of a map, 8 MB, whatever the size of the corpus.
BITS = 1 << 26
#: Bytes of text that a task looks at together.
SLICE = 1_000_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: What ends a piece, and what else parts words.
ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
PARTS = ENDS | np.isin(np.arange(256), [0x20, 0x09])

COUNTED = "lang string, phrase string, n long, before_low long, before_high long, after_low long, after_high long"


class Words(NamedTuple):
    """The words of some texts, with one space after each in ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    piece: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words in lower case (A to Z only); words of one piece can form a phrase."""
    closed = offsets[1:] + np.arange(len(offsets) - 1)
    text = np.full(len(data) + len(closed), 0x0A, np.uint8)  # each text ends its last piece
    text[np.delete(np.arange(len(text)), closed)] = LOWER[data]
    inside = ~PARTS[text]
    before = np.concatenate([[False], inside[:-1]])
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(before & ~inside)
    piece = np.cumsum(ENDS[text])[starts]
    kept = inside | before
    place = np.cumsum(kept) - kept
    return Words(np.where(inside, text, 0x20)[kept].astype(np.uint8), place[starts], place[ends], np.searchsorted(closed, starts), piece)


def _language_keys(langs: pa.Array) -> np.ndarray:
    """A number for every row's language."""
    coded = langs.dictionary_encode()
    names = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in coded.dictionary.to_pylist()]
    return np.array(names or [0], np.uint64)[coded.indices.to_numpy()] if len(langs) else np.zeros(0, np.uint64)


def _texts_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])])


class Slice:
    """Phrases of a slice of texts as numbers, and their counts."""

    def __init__(self, langs: pa.Array, data: np.ndarray, offsets: np.ndarray):
        self.words = split_words(data, offsets)
        self.langs, self.of = langs, _language_keys(langs)[self.words.row]
        self.rolling = Rolling(self.words.data)
        self.single = self.keys(np.arange(len(self.of)), 1)

    def keys(self, first: np.ndarray, size: int) -> np.ndarray:
        """The numbers of the phrases of ``size`` words from ``first`` on."""
        return mixed(self.rolling.ranges(self.words.starts[first], self.words.ends[first + size - 1]) + self.of[first])

    def whole(self, first: np.ndarray, size: int) -> np.ndarray:
        """Those of ``first`` that have ``size`` words in their piece."""
        first = first[first + size <= len(self.of)]
        return first[self.words.piece[first] == self.words.piece[first + size - 1]]

    def counted(self, found: list[tuple[np.ndarray, int]]) -> pa.RecordBatch:
        """One row per phrase, with the smallest and largest number of the words beside it; 0 where a piece begins or ends."""
        first = np.concatenate([f for f, _ in found])
        last = np.concatenate([f + size - 1 for f, size in found])
        key = np.concatenate([self.keys(f, size) for f, size in found])
        piece = np.concatenate([[-1], self.words.piece, [-1]])
        single = np.concatenate([[0], self.single, [0]]).astype(np.uint64).view(np.int64)
        before = np.where(piece[first] == piece[first + 1], single[first], 0)
        after = np.where(piece[last + 2] == piece[last + 1], single[last + 2], 0)
        order = np.argsort(key)
        begin = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]])) if len(key) else order
        one = order[begin]
        columns = [np.diff(begin, append=len(key))]
        for beside in (before, after):
            columns += [pick.reduceat(beside[order], begin) if len(begin) else beside for pick in (np.minimum, np.maximum)]
        texts = _texts_of(self.words.data, self.words.starts[first[one]], self.words.ends[last[one]])
        return pa.RecordBatch.from_arrays(
            [self.langs.take(pa.array(self.words.row[first[one]])), texts, *(pa.array(c.astype(np.int64)) for c in columns)],
            names=["lang", "phrase", "n", "before_low", "before_high", "after_low", "after_high"],
        )


def _count(texts: DataFrame, choose: Callable[[Slice], list[tuple[np.ndarray, int]]]) -> DataFrame:
    """The phrases that ``choose`` names in each slice, counted over all texts."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text", SLICE):
            own = Slice(part.column("lang"), data, offsets)
            yield own.counted(choose(own))

    beside = [pick(name).alias(name) for name in ("before_low", "before_high", "after_low", "after_high") for pick in [F.min if name.endswith("low") else F.max]]
    return texts.mapInArrow(per_batch, COUNTED).groupBy("lang", "phrase").agg(F.sum("n").alias("n"), *beside)


def _phrase_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("phrase"))
        keys = mixed(Rolling(data).ranges(offsets[:-1], offsets[1:]) + _language_keys(batch.column("lang")))
        yield pa.RecordBatch.from_arrays([pa.array((keys % np.uint64(BITS)).astype(np.int64) + 1)], names=["bit"])


def bit_map(phrases: DataFrame) -> Broadcast:
    """A map of ``BITS`` bits with one set for every phrase, built by the tasks and sent to all."""
    bits = phrases.select("lang", "phrase").mapInArrow(_phrase_keys, "bit long")
    parts = bits.groupBy(F.bitmap_bucket_number("bit").alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    whole = np.zeros(BITS // 8, np.uint8)
    for part in parts.collect():  # at most BITS // 32768 rows of 4 kB
        whole[(part["at"] - 1) * 4096 : part["at"] * 4096] = np.frombuffer(part["bits"], np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(whole)


def _in(keys: np.ndarray, bits: Broadcast) -> np.ndarray:
    at = (keys % np.uint64(BITS)).astype(np.int64)
    return (bits.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _parts(phrase: Column, first: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, size), " ")


def _scored(phrases: DataFrame, firsts: DataFrame, rests: DataFrame, totals: DataFrame) -> DataFrame:
    """The lowest-scoring cut of every phrase: lang, phrase, a, l, r, n, score."""
    size = F.size(F.split("phrase", " "))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), size.alias("size"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", _parts(F.col("phrase"), F.lit(1), F.col("k")).alias("first"), _parts(F.col("phrase"), F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    # Decimals of 38 digits hold the products of corpora up to 10**15 words.
    a, n, left, right = (f"cast({c} as decimal(15, 0))" for c in "anlr")
    score = F.expr(f"(cast(1000 as decimal(4, 0)) * {a} * {n}) div ({left} * {right})")
    known = cuts.join(firsts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    known = known.join(rests.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).join(totals, "lang")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r", "n")).alias("cut")
    return known.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``docs`` has ``text`` (null: empty) and ``lang`` (null: ``und``); other
    columns are not read, and repeated rows count again. Phrases have 2 to 5
    words within one piece (between marks or line ends) and ``a`` occurrences,
    at least ``least``. ``l`` and ``r`` are the occurrences of the parts at the
    lowest-scoring cut, ``n`` all words of the language, and the score
    1000 a n / (l r), rounded down. A phrase is left out if it stands in a
    longer one each time it occurs. Ties go to more occurrences, then to the
    smaller phrase by UTF-8 bytes. Without frequent phrases there are no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    with job_stages(spark) as stage:
        words = stage(_count(texts, lambda s: [(np.arange(len(s.of)), 1)]).select("lang", "phrase", "n"))
        totals = stage(words.groupBy("lang").agg(F.sum("n").alias("n")))
        words = stage(words.where(F.col("n") >= least))
        frequent = bit_map(words)
        best, opened, limit, unsettled = None, 0, least * WIDER, totals
        while True:
            frontier = words.where((F.col("n") > opened) & (F.col("n") <= limit)).join(unsettled.select("lang"), "lang", "left_semi")
            new = _grown(texts, frontier, frequent, words, totals, least, stage)
            ranked = (new if best is None else best.unionByName(new)).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            best = stage(ranked.where(F.col("rank") <= top).drop("rank"))
            # What the rest of a language's frontier can reach, and what it has to.
            reach = words.where(F.col("n") > limit).groupBy("lang").agg(F.min("n").alias("rarest"))
            held = best.groupBy("lang").agg(F.count(F.lit(1)).alias("held"), F.min("score").alias("lowest"))
            can = F.expr("(cast(1000 as decimal(4, 0)) * cast(n as decimal(15, 0))) div cast(rarest as decimal(15, 0))")
            open_ = (F.coalesce("held", F.lit(0)) < top) | (can >= F.col("lowest"))
            unsettled = stage(unsettled.select("lang", "n").join(reach, "lang").join(held, "lang", "left").where(open_).select("lang", "n", "rarest"))
            rarest = unsettled.agg(F.min("rarest")).first()[0]
            if rarest is None:
                break
            opened, limit = limit, rarest * WIDER
        result = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        return staged(result.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _grown(texts: DataFrame, frontier: DataFrame, frequent: Broadcast, words: DataFrame, totals: DataFrame, least: int, stage: Callable) -> DataFrame:
    """All frequent phrases that start with a word of the frontier and stand on their own, scored."""
    opened = bit_map(frontier)

    def pairs(s: Slice) -> list[tuple[np.ndarray, int]]:
        first = s.whole(np.flatnonzero(_in(s.single, opened)), 2)
        return [(first[_in(s.single[first + 1], frequent)], 2)]

    def starting_here(found: DataFrame) -> DataFrame:
        """Without the phrases that the maps let through by chance."""
        starts = frontier.select("lang", F.col("phrase").alias("start"))
        return found.where(F.col("n") >= least).withColumn("start", F.split("phrase", " ")[0]).join(starts, ["lang", "start"], "left_semi").drop("start")

    two = stage(starting_here(_count(texts, pairs)))
    growing = bit_map(two)

    def longer(s: Slice) -> list[tuple[np.ndarray, int]]:
        first = s.whole(np.flatnonzero(_in(s.single, opened)), 2)
        first, found = first[_in(s.keys(first, 2), growing)], []
        for size in range(3, LONGEST + 1):
            first = s.whole(first, size)
            first = first[_in(s.single[first + size - 1], frequent)]
            found.append((first, size))
        return found

    phrases = stage(two.unionByName(starting_here(_count(texts, longer))))
    # How often the ends of these phrases occur: they may start with any word.
    size = F.size(F.split("phrase", " "))
    tails = phrases.where(size > 2).select("lang", size.alias("size"), "phrase", F.explode(F.sequence(F.lit(2), size - 1)).alias("at"))
    tails = stage(tails.select("lang", _parts(F.col("phrase"), F.col("at"), F.col("size")).alias("phrase")).distinct())
    wanted = bit_map(tails)

    def ends(s: Slice) -> list[tuple[np.ndarray, int]]:
        every, found = np.flatnonzero(_in(s.single, frequent)), []
        for size in range(2, LONGEST):
            first = s.whole(every, size)
            found.append((first[_in(s.keys(first, size), wanted)], size))
        return found

    rests = _count(texts, ends).join(tails, ["lang", "phrase"], "left_semi").select("lang", "phrase", "n").unionByName(words)
    firsts = phrases.select("lang", "phrase", "n").unionByName(words)
    inside = [(F.col(f"{side}_low") == F.col(f"{side}_high")) & (F.col(f"{side}_low") != 0) for side in ("before", "after")]
    alone = phrases.where((size == LONGEST) | ~(inside[0] | inside[1]))
    return _scored(alone, firsts, rests, totals)


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the documents."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
