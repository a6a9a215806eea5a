"""Document fingerprints by winnowing.

Every run of k characters gets a rolling hash, and the smallest hash of each
window of consecutive runs is kept with its position, the rightmost one on a
tie. Two texts that share a passage of at least window + k - 1 characters
therefore share a kept hash. Runs and windows are shorter in short texts, so
that half of the text is always such a passage; two texts are compared with
those of the longer one.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_RESULT = {"n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(), "edited_fingerprint": pa.string(),
           "near_edited": pa.float64(), "near_next": pa.float64()}


def hashes_of_runs(codes: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of every run of k codes, doubling the run length until it is k."""
    total, covered = np.zeros(len(codes) + 1 - k, np.uint64), 0
    power, length, base = codes.astype(np.uint64) + np.uint64(1), 1, _BASE
    while True:
        if k & length:
            total = total * base + power[covered:covered + len(total)]
            covered += length
        if 2 * length > k:
            break
        power = power[:-length] * base + power[length:]
        length, base = 2 * length, np.uint64(int(base) ** 2 % 2**64)
    total ^= total >> np.uint64(32)
    total *= _MIX
    return total ^ total >> np.uint64(29)


def fitting(n_chars: int, k: int, window: int) -> tuple[int, int]:
    """Run length and window, at most as given, with which half of a text of `n_chars` characters is sure to share a hash.

    The window shrinks first, as a smaller one keeps every hash that a larger
    one does. Runs are halved only where they are over two thirds of the half.
    """
    half = n_chars - n_chars // 2
    while k > 1 and 3 * k > 2 * half:
        k //= 2
    return k, max(1, min(window, half - k + 1))


def winnow(text: str, k: int = 24, window: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes and their positions. A text under k characters has one run, itself; an empty one none."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    hashes = (hashes_of_runs(codes, min(k, len(codes))) >> np.uint64(32)).astype(np.uint32)
    n = len(hashes)
    # The low half counts down, so that the rightmost of equal hashes is the smallest.
    least = hashes.astype(np.uint64) << np.uint64(32) | np.arange(n - 1, -1, -1, dtype=np.uint64)
    window, length = min(window, n), 1
    while 2 * length <= window:
        least = np.minimum(least[:-length], least[length:])
        length *= 2
    if length < window:
        least = np.minimum(least[:length - window], least[window - length:])
    kept = n - 1 - (least[np.append(True, least[1:] != least[:-1])] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return hashes[kept], kept


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of all distinct hashes of two fingerprints; 1 for two empty texts."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def _written(hashes: np.ndarray, positions: np.ndarray) -> str:
    """Hex digits: eight for each hash, then eight for its position."""
    return np.stack([hashes, positions.astype(np.uint32)], axis=1).astype(">u4").tobytes().hex()


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _destinations(documents: DataFrame, ranges: int) -> F.arrow_udf:
    """Which ranges of ids a document goes to: its own, and as `tail` the one before if it is first in its own."""
    in_ranges = documents.where("doc_id IS NOT NULL").select("doc_id").repartitionByRange(ranges, "doc_id")
    # One row for each range, however many documents there are.
    firsts = sorted(first for _, first in in_ranges.groupBy(F.spark_partition_id()).agg(F.max("doc_id")).collect())

    @F.arrow_udf("array<struct<range: int, tail: boolean>>")
    def destinations(ids: pa.Array) -> pa.Array:
        places = []
        for i in ids.to_pylist():
            own = 0 if i is None else bisect_left(firsts, i)
            is_first = firsts[own] == i if firsts else True
            before = {"range": (own + 1) % max(len(firsts), 1), "tail": True}
            places.append([{"range": own, "tail": False}, *[before] * is_first])
        return pa.array(places, pa.list_(pa.struct([("range", pa.int32()), ("tail", pa.bool_())])))

    return destinations


def fingerprint_edits(documents: DataFrame, k: int = 24, window: int = 40, ranges: int = 1000) -> DataFrame:
    """One row per document: how far its fingerprint survives an edit that replaces its second half.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next. The edit takes the start of the next document in
    descending doc_id (a whole number); the last one takes the first. Documents
    are sorted in up to `ranges` ranges of ids and read one after another, and
    only each range's first document is also sent to the range before.

    `k` and `window` hold for long texts and shrink with short ones (`fitting`),
    so near_edited is above 0 for every text. Stored fingerprints compare
    directly where the run length is the same, as it is for all texts from 3 * k
    characters on; near_next compares any two.

    A null text counts as empty, null ids come last, rows that repeat an id
    follow each other in the order of their texts, other columns are ignored,
    and an empty table gives no rows.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    id_type = documents.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous = None
        for batch in batches:
            found = []
            for doc_id, text, tail in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "tail")), strict=True):
                if tail and previous is None:
                    continue  # a repeated id; the first of its texts has ended the range
                fit = fitting(len(text), k, window)
                current = doc_id, text, fit, winnow(text, *fit)
                if previous is not None:
                    found.append(_compared(previous, current))
                previous = None if tail else current
            types = [batch["doc_id"].type, *_RESULT.values()]
            columns = list(zip(*found, strict=True)) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", *_RESULT])

    dealt = documents.withColumn("to", F.explode(_destinations(documents, ranges)("doc_id"))).select("to.*", "doc_id", "text")
    return (dealt.repartition("range").sortWithinPartitions("range", "tail", F.desc_nulls_last("doc_id"), "text")
            .mapInArrow(compare, f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double"))


def _compared(document: tuple, following: tuple) -> tuple:
    """The result for one document, from (doc_id, text, fit, fingerprint) of it and the next one."""
    (doc_id, text, fit, hashes), (_, next_text, next_fit, next_hashes) = document, following
    changed = _edited(text, next_text)
    edited, longer = winnow(changed, *fit), max(fit, next_fit)
    pair = [found[0] if own == longer else winnow(t, *longer)[0] for t, own, found in ((text, fit, hashes), (next_text, next_fit, next_hashes))]
    return (doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(), _written(*hashes), _written(*edited),
            likeness(hashes[0], edited[0]), likeness(*pair))
