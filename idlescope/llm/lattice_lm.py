"""Likelihood of texts under a lattice of subword pieces.

Every way to write a word in pieces of an existing vocabulary counts, weighted
by how likely its pieces are, so unseen words get a sensible probability. A
word seen in training has one more way, the word as a whole. Probabilities are
counted over the training documents; each seen word gives up a part of a count
to the ways through pieces.

Words are looked up where chunks of documents meet: each chunk sends its
distinct words once, every distinct word of the corpus is scored once, and the
scores go back to the chunks.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope.llm.chunks import in_chunks

_WORD_START = "▁"
_WORDS, _DISTINCT = -1, -2
_GIVEN_UP = 0.6


@functools.lru_cache(maxsize=1)
def _vocabulary(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "replace").lower().split()


class PieceLattice:
    """Sums the probability of a word over all its segmentations."""

    def __init__(self, path: str, counts: dict[int, int]):
        vocabulary = _vocabulary(path)
        usable = [i for i in range(vocabulary.get_piece_size()) if not vocabulary.is_control(i) and not vocabulary.is_unknown(i)]
        total = sum(counts.values()) + len(usable)
        chance = {i: math.log((counts.get(i, 0) + 1) / total) for i in usable}
        self.byte = [chance[vocabulary.piece_to_id(f"<0x{b:02X}>")] for b in range(256)]
        pieces = {vocabulary.id_to_piece(i): p for i, p in chance.items() if not vocabulary.is_byte(i)}
        # Starts of pieces are entries too, so that a search can stop early.
        self.pieces: dict[str, float | None] = {piece[:n]: None for piece in pieces for n in range(1, len(piece))} | pieces

    def log_probability(self, word: bytes) -> float:
        """Natural logarithm of the probability of a word, by forward recursion."""
        text, pieces, stop = _WORD_START + word.decode(), self.pieces, 0
        arriving: list[list[float]] = [[] for _ in range(len(text) + 1)]
        arriving[0].append(0.0)
        for at, ways in enumerate(arriving):
            top = max(ways)
            so_far = top if len(ways) == 1 else top + math.log(sum([math.exp(w - top) for w in ways]))
            if at == len(text):
                return so_far
            for stop in range(at + 1, len(text) + 1):
                chance = pieces.get(text[at:stop], 0)
                if chance:
                    arriving[stop].append(so_far + chance)
                elif chance == 0:
                    break
            if ord(text[at]) > 127 or text[at] not in pieces or pieces[text[at]] is None:
                arriving[at + 1].append(so_far + sum(self.byte[b] for b in text[at].encode()))
        raise AssertionError


def _by_bucket(counts: dict[bytes, int], buckets: int) -> dict[str, list]:
    """Words and their counts, packed for the bucket each belongs to."""
    parts: dict[int, list[bytes]] = defaultdict(list)
    for word in counts:
        parts[zlib.crc32(word) % buckets].append(word)
    return {"bucket": pa.array(list(parts), pa.int32()), "words": [b" ".join(p) for p in parts.values()],
            "counts": [np.array([counts[w] for w in p], "<u4").tobytes() for p in parts.values()]}


def _added_up(words: Iterable[bytes], counts: Iterable[bytes]) -> dict[bytes, int]:
    total: dict[bytes, int] = defaultdict(int)
    for some, n in zip(words, counts, strict=True):
        for word, count in zip(some.split(b" "), np.frombuffer(n, "<u4").tolist(), strict=True):
            total[word] += count
    return total


def _learn(documents: DataFrame, vocabulary: str, buckets: int) -> tuple[dict[int, int], int, int]:
    """Counts of pieces, words and distinct words over all `documents`. No more rows than the vocabulary has pieces are collected."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text.as_py()))
            if len(counts) > 300_000:
                yield pa.RecordBatch.from_pydict(_by_bucket(counts, buckets))
                counts.clear()
        if counts:
            yield pa.RecordBatch.from_pydict(_by_bucket(counts, buckets))

    def cut(group: pa.Table) -> pa.Table:
        total = _added_up(group["words"].to_pylist(), group["counts"].to_pylist())
        found = np.zeros(_vocabulary(vocabulary).get_piece_size(), np.int64)
        words = list(total)
        for at in range(0, len(words), 20_000):
            some = words[at:at + 20_000]
            ids = _vocabulary(vocabulary).encode([w.decode() for w in some], num_threads=1)
            np.add.at(found, np.fromiter((i for word in ids for i in word), np.int64), np.repeat([total[w] for w in some], [len(i) for i in ids]))
        seen = np.flatnonzero(found)
        return pa.table({"piece": pa.array([*seen, _WORDS, _DISTINCT], pa.int32()), "n": pa.array([*found[seen], sum(total.values()), len(total)], pa.int64())})

    rows = (documents.select("text").mapInArrow(count, "bucket int, words binary, counts binary")
            .groupBy("bucket").applyInArrow(cut, "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect())
    counts = {row["piece"]: row["n"] for row in rows}
    return counts, counts.pop(_WORDS, 0), counts.pop(_DISTINCT, 0)


def score_documents(documents: DataFrame, vocabulary: str, folds: int = 7, held_out: int = 2, bytes_per_chunk: int = 4_000_000) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score and lattice_score.

    Tokens are a text's words and one end. Learns from the documents outside
    the held-out fold, crc32(doc_id) mod `folds` = `held_out`. `base_score` is
    the log10 probability under word counts plus one, `score` that under the
    piece lattice and the counts of whole words, `lattice_score` that under the
    piece lattice alone.

    A null text counts as empty and has the end alone, repeated rows each count
    and are returned, other columns are ignored, and an empty table gives no rows.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds
    dealt, _, buckets = in_chunks(documents, bytes_per_chunk)
    dealt = dealt.withColumn("held_out", fold == held_out)
    training = dealt.where("not held_out")
    ends = training.count()
    pieces, n_words, n_distinct = _learn(training, vocabulary, buckets)
    train_tokens, distinct_tokens = n_words + ends, n_distinct + (ends > 0)
    word_next, end_next = (math.log((n + 1) / (train_tokens + 2)) for n in (n_words, ends))
    to_pieces = math.log((_GIVEN_UP * n_distinct + 1) / (n_words + 1))
    all_tokens = math.log10(train_tokens + distinct_tokens + 1)

    def ask(group: pa.Table) -> pa.Table:
        counts: Counter[bytes] = Counter()
        for text, out in zip(group["text"], group["held_out"].to_pylist(), strict=True):
            words = words_of(text.as_py())
            counts.update(dict.fromkeys(words, 0) if out else words)
        found = _by_bucket(counts, buckets)
        return pa.table(found | {"chunk": pa.array([group["chunk"][0].as_py()] * len(found["words"]), pa.int32())})

    def answer(group: pa.Table) -> pa.Table:
        lattice = PieceLattice(vocabulary, pieces)
        total = _added_up(group["words"].to_pylist(), group["counts"].to_pylist())
        scores = {word: lattice.log_probability(word) for word in total}
        asked = [words.split(b" ") for words in group["words"].to_pylist()]
        return pa.table({"chunk": group["chunk"], "words": group["words"],
                         "counts": [np.array([total[w] for w in words], "<u8").tobytes() for words in asked],
                         "scores": [np.array([scores[w] for w in words], "<f8").tobytes() for words in asked]})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        place = {word: i for i, word in enumerate(w for some in answers["words"].to_pylist() for w in some.split(b" "))}
        counts = np.frombuffer(b"".join(answers["counts"].to_pylist()), "<u8")
        by_pieces = np.frombuffer(b"".join(answers["scores"].to_pylist()), "<f8")
        as_whole = np.where(counts > 0, np.log((np.maximum(counts, 1) - _GIVEN_UP) / (n_words + 1)), -np.inf)
        # One row per word, so that a text looks each of its words up once and adds the rows up.
        of_word = np.stack([counts > 0, np.log10(counts + 1.0), np.logaddexp(as_whole, to_pieces + by_pieces), by_pieces], axis=1)
        rows = []
        for text in texts["text"]:
            found = words_of(text.as_py())
            n_known, base, whole, lattice = of_word[np.fromiter(map(place.__getitem__, found), np.int64, len(found))].sum(axis=0).tolist()
            n_tokens, lengths = len(found) + 1, len(found) * word_next + end_next
            rows.append((n_tokens, int(n_known) + (ends > 0), train_tokens, base + math.log10(ends + 1) - n_tokens * all_tokens,
                         (whole + lengths) / math.log(10), (lattice + lengths) / math.log(10)))
        names = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "lattice_score"]
        return pa.table({"doc_id": texts["doc_id"], "held_out": texts["held_out"]} | dict(zip(names, map(list, zip(*rows, strict=True)) if rows else [[]] * 6, strict=True)),
                        schema=pa.schema([texts.schema.field("doc_id"), texts.schema.field("held_out"), *((n, pa.int64()) for n in names[:3]), *((n, pa.float64()) for n in names[3:])]))

    answers = (dealt.groupBy("chunk").applyInArrow(ask, "bucket int, words binary, counts binary, chunk int")
               .groupBy("bucket").applyInArrow(answer, "chunk int, words binary, counts binary, scores binary"))
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, lattice_score double")
