"""Token ids of whole texts, by the tokenizers library."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable

import pyarrow as pa
import regex

def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Words, and parts of words, that a worker process remembers, some 200 bytes each; of twice as many, it forgets those
#: not met for longest. They stay in memory as long as Spark keeps the process.
REMEMBERED = 800_000
ODD_SPACE = re.compile(r"\s\s")
WORD_START = re.compile(r"(?<=\S)(?= )")
#: How byte-level BPE vocabularies cut text before merging.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from U+0100 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(others)}


SPACE = byte_letters()[32]
#: Marks that can end a word without being part of it.
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
#: Write so many ids as little-endian 32-bit numbers.
PACKERS = [struct.Struct(f"<{n}I").pack for n in range(64)]


class Words(dict):
    """The ids of each word together with the space before it, as little-endian 32-bit numbers."""

    def __init__(self, merges: Callable[[str], list]):
        super().__init__()
        self.merges = merges
        self.letters = byte_letters()
        self.earlier: dict[str, bytes] = {}
        #: The ids of parts without a space before them, such as a word's comma.
        self.inner: dict[str, bytes] = {}

    def forget(self) -> None:
        """Keep what was met since this was last called, and let the rest go."""
        self.earlier = dict(self)
        self.clear()
        self.inner.clear()

    def __missing__(self, word: str) -> bytes:
        if word in self.earlier:
            ids = self.earlier[word]
        elif word.isalpha():
            ids = self.packed(self.merges(SPACE + (word if word.isascii() else self.spelled(word))))
        elif not word or word[0].isspace() or word[-1].isspace():
            raise KeyError(word)  # white space beside the space: it has to be cut with the rest of the text
        elif (stem := word.rstrip(MARKS)).isalpha():
            ids = self[stem] + self.merged(word[len(stem) :])  # the marks behind a word are one part
        else:
            ids = self.cut(" " + word)
        self[word] = ids
        return ids

    def spelled(self, part: str) -> str:
        return part.encode().decode("latin-1").translate(self.letters)

    @staticmethod
    def packed(tokens: list) -> bytes:
        return PACKERS[len(tokens)](*[token.id for token in tokens]) if len(tokens) < len(PACKERS) else b"".join([PACKERS[1](token.id) for token in tokens])

    def merged(self, part: str) -> bytes:
        if part not in self.inner:
            self.inner[part] = self.packed(self.merges(self.spelled(part)))
        return self.inner[part]

    def cut(self, text: str) -> bytes:
        return b"".join([self[part[1:]] if part[0] == " " and part[1:].isalpha() else self.merged(part) for part in PARTS.findall(text)])


class Encoder:
    """Encodes texts as little-endian 32-bit ids, each distinct word once.

    For byte-level BPE vocabularies. They never merge across the border
    between a word and the space before the next one, so a text's ids are
    those of its words; only words not met before go through the tokenizer's
    model. A vocabulary's added tokens, such as an end-of-text mark, have ids of
    their own wherever a text spells them out, and the text is cut there first.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        from tokenizers import Tokenizer

        self.remembered = remembered
        self.tokenizer = Tokenizer.from_file(path)
        self.words = Words(self.tokenizer.model.tokenize)
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = {token.content: PACKERS[1](number) for number, token in added.items()}
        # Where two begin at one place, the longer one counts; without any, nothing matches.
        self.marks = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or "(?!)")
        #: Whether finding them takes more than their spelling: white space or word borders around them, or a second pass.
        self.by_context = any(token.lstrip or token.rstrip or token.single_word or token.normalized for token in added.values())

    def encode(self, text: str) -> bytes:
        if len(self.words) > self.remembered:
            self.words.forget()
        if not self.marks.search(text):
            return self.between(text)
        if self.by_context:
            return b"".join(map(PACKERS[1], self.tokenizer.encode(text, add_special_tokens=False).ids))
        ids, at = [], 0
        for mark in self.marks.finditer(text):
            ids += self.between(text[at : mark.start()]), self.added[mark.group()]
            at = mark.end()
        return b"".join([*ids, self.between(text[at:])])

    def between(self, text: str) -> bytes:
        """The ids of text that holds no added token."""
        first, *others = text.split(" ")
        try:
            return self.words.cut(first) + b"".join(map(self.words.__getitem__, others))
        except KeyError:
            return self.words.cut(text)


_encoders: dict[tuple[str, int], Encoder] = {}


def encoder(path: str, remembered: int = REMEMBERED) -> Encoder:
    """This worker process's encoder for a vocabulary file."""
    if (path, remembered) not in _encoders:
        _encoders[path, remembered] = Encoder(path, remembered)
    return _encoders[path, remembered]


def encoded(column: pa.Array, path: str, remembered: int = REMEMBERED) -> list[bytes]:
    """The ids of every text, each followed by the end id 0; null is empty text."""
    end = b"\0\0\0\0"
    encode = encoder(path, remembered).encode
    return [encode(text or "") + end for text in column.to_pylist()]
