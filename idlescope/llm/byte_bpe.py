"""Byte-level BPE from a file of merge ranks, in time linear in the text.

A text is cut by a split pattern, and each match is written in tokens on its
own. Merging pairs step by step is not needed for that: a row of tokens is what
the merges give exactly if each two neighbours in it are. So the longest token
that fits its left neighbour is taken each time, and where none leads on, the
last one is replaced by a shorter one. Places found to lead nowhere are not
tried again.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Contractions, then letters, digits and marks with a space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Split patterns don't count the four separators 1C-1F as white space; Python's do.
_SPACE, _INK = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_STRETCH = re.compile(rf"{_SPACE}*{_INK}+|{_SPACE}+")
_BEFORE_SPACE = re.compile(rf"(?<={_INK})(?={_SPACE})")
_BLOCK = 1_000_000
_REMEMBERED = 500_000
_LONGEST_REMEMBERED = 100


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids, which are also the order of merges, from lines of base64 text and number."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class RankEncoder:
    """Writes texts in the tokens of a vocabulary, and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.token = [b""] * (max(ranks.values()) + 1)
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.token))]
        self.shorter = [-1] * len(self.token)
        self.longest_token = max(map(len, ranks))
        self.never = len(self.token)
        self.growth: dict[bytes, tuple] = {}
        self.compatible: dict[int, bool] = {}
        self.matches: dict[str, bytes] = {}
        self.stretches: dict[str, bytes] = {}
        # Every beginning of a token, with the longest token that it starts with. The automaton
        # takes characters, so each byte is written as the Latin-1 character of its number.
        self.beginnings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.token[rank] = token
            longest = -1
            for end in range(1, len(token) + 1):
                if end == len(token):
                    self.shorter[rank] = longest
                longest = ranks.get(token[:end], longest)
                self.beginnings.add_word(token[:end].decode("latin-1"), longest)

    def _longest_at(self, characters: str, start: int) -> int:
        """The longest token that the characters from `start` on begin with."""
        ahead = characters[start:start + self.longest_token]
        return self.beginnings.get(ahead[:self.beginnings.longest_prefix(ahead)])

    def _growth(self, token: bytes) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
        """What stands at the left and at the right edge of a token while it is merged, each with the rank of the merge that ends it."""
        growth = self.growth.get(token)
        if growth is None:
            parts, left, right = [token[i:i + 1] for i in range(len(token))], [], []
            while len(parts) > 1:
                rank, i = min((self.ranks.get(parts[i] + parts[i + 1], self.never), i) for i in range(len(parts) - 1))
                if i == 0:
                    left.append((parts[0], rank))
                if i == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            growth = self.growth[token] = left + [(token, self.never)], right + [(token, self.never)]
        return growth

    def fits(self, left: int, right: int) -> bool:
        """Whether the merges leave these two tokens as they are when they stand side by side.

        They don't if, at some time, the pieces that meet between them merge
        before either grows on its own side. Of equal merges the leftmost is first.
        """
        fits = self.compatible.get(left << 32 | right)
        if fits is None:
            edges, others, i, j = self._growth(self.token[left])[1], self._growth(self.token[right])[0], 0, 0
            while True:
                (a, a_ends), (b, b_ends) = edges[i], others[j]
                across = self.ranks.get(a + b, self.never)
                if fits := across == self.never and a_ends == b_ends == self.never:
                    break
                if across < a_ends and across <= b_ends:
                    break
                if a_ends <= b_ends:
                    i += 1
                else:
                    j += 1
            if len(self.compatible) > _REMEMBERED:
                self.compatible.clear()
            self.compatible[left << 32 | right] = fits
        return fits

    def encode_match(self, text: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if text in self.ranks:
            return [self.ranks[text]]
        characters, ids, start, dead = text.decode("latin-1"), [], 0, set()
        candidate = self._longest_at(characters, 0)
        while True:
            end = start + len(self.token[candidate])
            if end not in dead and (not ids or self.fits(ids[-1], candidate)):
                ids.append(candidate)
                if end == len(text):
                    return ids
                start = end
                candidate = self._longest_at(characters, start)
                continue
            candidate = self.shorter[candidate]
            while candidate < 0:
                dead.add(start)
                start -= len(self.token[ids[-1]])
                candidate = self.shorter[ids.pop()]

    def _encode_stretch(self, stretch: str) -> bytes:
        """Packed ids of some white space and the word after it, where splits never depend on what is around."""
        ids = []
        for match in self.pattern.findall(stretch):
            packed = self.matches.get(match)
            if packed is None:
                packed = b"".join([self.packed[i] for i in self.encode_match(match.encode())])
                if len(match) <= _LONGEST_REMEMBERED:
                    if len(self.matches) > _REMEMBERED:
                        self.matches.clear()
                    self.matches[match] = packed
            ids.append(packed)
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, packed as little-endian unsigned 32-bit integers."""
        ids, start = [], 0
        while start < len(text):
            cut = _BEFORE_SPACE.search(text, start + _BLOCK)
            end = cut.start() if cut else len(text)
            stretches = _STRETCH.findall(text, start, end)
            new = set(stretches).difference(self.stretches)
            if len(self.stretches) + len(new) > _REMEMBERED:
                self.stretches.clear()
                new = set(stretches)
            for stretch in new:
                self.stretches[stretch] = self._encode_stretch(stretch)
            ids.append(b"".join(map(self.stretches.__getitem__, stretches)))
            for stretch in new:
                if len(stretch) > _LONGEST_REMEMBERED:
                    del self.stretches[stretch]
            start = end
        return b"".join(ids)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.token.__getitem__, memoryview(ids).cast("I")))


@functools.lru_cache(maxsize=2)
def rank_encoder(path: str, pattern: str = SPLIT_PATTERN) -> RankEncoder:
    """The encoder of a file of merge ranks, made once per Python worker."""
    return RankEncoder(read_ranks(path), pattern)


def encode_by_ranks(documents: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """One row per document: doc_id, its `ids` as packed unsigned 32-bit integers, and the bytes `decoded` from them.

    Needs no shuffle. A null text counts as empty and has no ids, repeated rows
    and null ids are each returned, other columns are ignored, and an empty
    table gives no rows. Special tokens in a text are ordinary text.
    """
    return _encode(documents, ranks, pattern, "ids binary, decoded binary", lambda ids, decoded: (ids, decoded))


def digest_by_ranks(documents: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """As `encode_by_ranks`, with n_tokens and SHA-256 digests in place of the ids and the decoded bytes."""
    return _encode(documents, ranks, pattern, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                   lambda ids, decoded: (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))


def _encode(documents: DataFrame, ranks: str, pattern: str, result: str, row) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks, pattern)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = encoder.encode(text.as_py())
                rows.append(row(ids, encoder.decode(ids)))
            columns = zip(*rows, strict=True) if rows else [[] for _ in types]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, types)], ["doc_id", *names])

    arrow = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*((name, arrow[kind]) for name, kind in map(str.split, result.split(", "))), strict=True)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {result}")
