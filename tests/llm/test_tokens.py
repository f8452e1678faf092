"""Token ids against the tokenizer itself, token files by round trip, and packed sequences put together again."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import AddedToken, Tokenizer

from gradewise.llm import packing, token_files, tokens

SCHEMA = "doc_id long, text string, part int, ids string"


def invented(n: int = 120) -> list[tuple]:
    """Made-up texts for the test: words, signs and white space of many kinds, a long one, repeats and nulls."""
    rng = random.Random(4)
    bits = [" ", " ", " ", "  ", "\n", "\t", "word", "Words", "it's", "é", "你好", "12", "9", ".", "!?", "<|endoftext|>", " ", "²"]
    rows = [(i, "".join(rng.choices(bits, k=rng.randrange(60))), 1, "x") for i in range(n)]
    return [*rows, (n, "long text " * 4000, 1, "x"), (n + 1, None, None, None), (n + 2, "", 1, "x"), (None, "no id", 1, "x"), rows[3]]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_words_encode_like_whole_texts(plain):
    encode = tokens.Encoder(tokens.tokenizer_file()).encode
    for _, text, *_ in invented(3000):
        assert [*np.frombuffer(encode(text or ""), "<u4"), 0] == plain(text)


def test_the_marks_behind_words_are_merged_once(plain):
    merge, merged = Tokenizer.from_file(tokens.tokenizer_file()).model.tokenize, []
    words = tokens.Words(lambda part: merged.append(part) or merge(part))
    for word in ("one,", "two,", "one?!", "two?!", "é_", "one"):
        assert [*np.frombuffer(words[word], "<u4"), 0] == plain(" " + word)
    assert len(merged) == len(set(merged)) == 6


def test_added_tokens_have_their_own_ids(scratch):
    encode = tokens.Encoder(tokens.tokenizer_file()).encode
    assert np.frombuffer(encode("the end <|endoftext|> next"), "<u4").tolist() == [1169, 886, 220, 50256, 1306]
    for more in ([AddedToken("<|end", normalized=False)], [AddedToken("<gap>", lstrip=True, normalized=False), AddedToken("word", single_word=True)]):
        tokenizer = Tokenizer.from_file(tokens.tokenizer_file())
        tokenizer.add_tokens(more)
        tokenizer.save(path := f"{scratch}/{len(more)}-more.json")
        encode = tokens.Encoder(path).encode
        for text in ("a  <gap> b", "words, a word", "<|endoftext|><|end of <|endoftext|>  ", "none"):
            assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("most", [1, 5, 300, 2**16, 2**32 - 1])
def test_blocks_round_trip(most):
    rng = np.random.default_rng(most % 97)
    for size in (0, 1, 255, 256, 257, 5000):
        ids = rng.integers(0, most, size, dtype=np.uint32)
        ids[rng.random(size) < 0.05] = most
        index, body = token_files.pack_blocks(ids)
        assert (token_files.unpack_blocks(index, np.frombuffer(body, np.uint8), size) == ids).all()


def test_files_hold_all_documents_in_order(spark, scratch, plain, monkeypatch):
    rows = invented()
    files = token_files.write_token_files(spark.createDataFrame(rows, SCHEMA), f"{scratch}/token-files", tokens.tokenizer_file())
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text, *_) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, plain(text))
        start += len(plain(text))


def test_sequences_hold_each_id_once(spark, plain):
    rows = invented()
    found = packing.pack(spark.createDataFrame(rows, SCHEMA), tokens.tokenizer_file(), length=64).collect()
    sequences: dict = {}
    documents: dict = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
        documents.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.ids))
    for pieces in sequences.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end == 64 or (end < 64 and end.bit_count() == 1)
    for doc_id, text, *_ in rows:
        ids = plain(text)
        pieces = sorted(set(documents[doc_id, len(ids)]))
        if doc_id != rows[3][0]:  # the repeated row has two sets of pieces
            assert b"".join(p for _, p in pieces) == np.array(ids, "<u4").tobytes()
    assert sum(len(r.ids) for r in found) == 4 * sum(len(plain(t)) for _, t, *_ in rows)


def test_checksums_are_of_little_endian_ids(spark, plain):
    found = packing.packed_pieces(spark.createDataFrame([(1, "some words", 1, "x")], SCHEMA), tokens.tokenizer_file()).collect()
    ids = np.array(plain("some words"), "<u4").tobytes()
    assert [(r.length, r.ids_crc32) for r in sorted(found, key=lambda r: r.start)] == [(2, zlib.crc32(ids[:8])), (1, zlib.crc32(ids[8:]))]
    assert packing.pack(spark.createDataFrame([], SCHEMA), tokens.tokenizer_file()).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = packing.hilbert_key(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
