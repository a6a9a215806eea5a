"""Near-duplicate documents by SimHash fingerprints, found by meeting in the middle.

Two 64-bit fingerprints that differ in few bits both lie close to a point
between them. Every distinct fingerprint is sent to all points within half the
allowed distance, and those that meet at a point are compared in full. For an
odd distance the half is rounded down and the fingerprint is cut into blocks:
each block in turn is left out, which takes the odd bit away for at least one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope.llm.components import connected_components, local_forest
from idlescope.session import checkpoint_root

_SEED = 42


def fingerprint(text: str, shingle: int = 3) -> int:
    """Majority of each bit over the XXH64 hashes of the text's word shingles; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split()  # of bytes: only A-Z change, and only ASCII white space parts
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1:], strict=False)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every document; a null text counts as empty."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "fingerprint"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(digest, f"doc_id {id_type}, fingerprint long")


def meeting_points(distance: int) -> np.ndarray:
    """Rows (bits kept, bits flipped): the points at which any two fingerprints within `distance` meet."""
    blocks = np.array_split(np.arange(64), 3) if distance % 2 else [np.arange(0)]
    everything, points = (1 << 64) - 1, []
    for left_out in blocks:
        kept = everything ^ sum(1 << int(b) for b in left_out)
        free = [b for b in range(64) if b not in left_out]
        for n in range(distance // 2 + 1):
            points += [(kept, sum(1 << b for b in bits)) for bits in combinations(free, n)]
    return np.array(points, np.uint64)


def _close_pairs(values: np.ndarray, keys: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between values that share a key and differ in at most `distance` bits, as a forest."""
    order = np.argsort(keys, kind="stable")
    values, keys = values[order], keys[order]
    at, step = np.arange(len(keys)), 0
    a = b = np.zeros(0, np.uint64)
    while len(at):
        step += 1
        at = at[at < len(keys) - step]
        at = at[keys[at] == keys[at + step]]
        near = at[np.bitwise_count(values[at] ^ values[at + step]) <= distance]
        if len(near):
            a, b = local_forest(np.concatenate([a, values[near]]), np.concatenate([b, values[near + step]]))
    return a, b


def _in_slabs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """Fingerprints of all batches, `size` at a time."""
    waiting, n = [], 0
    for batch in batches:
        waiting.append(batch["fingerprint"].to_numpy().view(np.uint64))
        n += len(waiting[-1])
        while n >= size:
            every = np.concatenate(waiting)
            yield every[:size]
            waiting, n = [every[size:]], n - size
    if n:
        yield np.concatenate(waiting)


def fingerprint_links(distinct: DataFrame, distance: int, per_bucket: int = 20_000, per_row: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `distance` bits of each other.

    Fingerprints meet in buckets of about `per_bucket`, or fewer while that
    would leave cores idle. What a task sends to a bucket is packed in one row
    for every `per_row` fingerprints, and nothing is sent where nothing goes.
    """
    points = meeting_points(distance)
    n = distinct.count()
    buckets = max(1, n // per_bucket, min(64, n // 2_000))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for every in _in_slabs(batches, per_row):
            values = np.repeat(every, len(points))
            point = np.tile(np.arange(len(points), dtype=np.uint16), len(every))
            keys = values & points[point, 0] ^ points[point, 1]
            bucket = ((keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            bucket, values, point = bucket[order], values[order], point[order]
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            yield pa.RecordBatch.from_pydict({"bucket": bucket[starts]} | {
                name: pa.array([part.tobytes() for part in np.split(column, starts[1:])], pa.binary()) for name, column in (("fingerprints", values), ("points", point))})

    def meet(group: pa.Table) -> pa.Table:
        values = np.frombuffer(b"".join(group["fingerprints"].to_pylist()), np.uint64)
        point = np.frombuffer(b"".join(group["points"].to_pylist()), np.uint16)
        a, b = _close_pairs(values, values & points[point, 0] ^ points[point, 1], distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (distinct.mapInArrow(send, "bucket int, fingerprints binary, points binary")
            .groupBy("bucket").applyInArrow(meet, "a long, b long"))


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents link when their fingerprints differ in at most `distance` bits;
    component_id is the smallest doc_id reachable by links. Texts without
    words (null and empty ones too) have fingerprint zero and link like others.
    Repeated rows are each returned, other columns are ignored, a null doc_id
    is never a component's smallest unless it has no other, and an empty table
    gives no rows.
    """
    checkpoint_root(documents.sparkSession)
    found = fingerprints(documents, shingle).checkpoint()
    firsts = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    moved = connected_components(fingerprint_links(firsts.select("fingerprint"), distance))
    classes = firsts.join(moved.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "component").select("fingerprint", "component_id").checkpoint()
    return found.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
