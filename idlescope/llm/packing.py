"""Best-two-fit packing of documents into training sequences of a fixed length.

A sequence is filled greedily with the longest pieces that fit. Its smallest
piece then makes room for two unpacked pieces wherever these fill the gap more
tightly. Only piece lengths move between tasks, never ids or texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope.llm.encoding import text_encoder


class _Unpacked:
    """Unpacked pieces by length. Bit n of `lengths` tells if a piece of length n is left; `mirrored` has it at `capacity` - n."""

    def __init__(self, lengths: list[int], capacity: int):
        self.capacity, self.lengths, self.mirrored = capacity, 0, 0
        self.pieces: list[list[int]] = [[] for _ in range(capacity + 1)]
        for piece, length in enumerate(lengths):
            self.put(piece, length)

    def put(self, piece: int, length: int) -> None:
        self.pieces[length].append(piece)
        self.lengths |= 1 << length
        self.mirrored |= 1 << (self.capacity - length)

    def take(self, length: int) -> int:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            self.lengths ^= 1 << length
            self.mirrored ^= 1 << (self.capacity - length)
        return piece

    def longest(self, room: int) -> int:
        """Length of the longest piece that fits, or 0."""
        return max(0, (self.lengths & ((2 << room) - 1)).bit_length() - 1)

    def best_two(self, room: int, over: int) -> tuple[int, int] | None:
        """Lengths of two pieces whose sum is the largest up to `room` and more than `over`."""
        for total in range(room, over, -1):
            both = self.lengths & (self.mirrored >> (self.capacity - total))
            while both:
                a = both.bit_length() - 1
                if a != total - a or len(self.pieces[a]) > 1:
                    return a, total - a
                both ^= 1 << a
        return None


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of piece numbers, each bin's lengths (1 to `capacity`) summing to at most `capacity`."""
    left, bins = _Unpacked(lengths, capacity), []
    while left.lengths:
        packed, room = [], capacity
        while room and (length := left.longest(room)):
            packed.append((length, left.take(length)))
            room -= length
        while room and len(packed) > 1:  # the pieces stand in falling order of length
            smallest, piece = packed[-1]
            two = left.best_two(room + smallest, smallest)
            if two is None:
                break
            packed[-1:] = [(length, left.take(length)) for length in two]
            left.put(piece, smallest)
            room += smallest - sum(two)
            packed.sort(reverse=True)
        bins.append([piece for _, piece in packed])
    return bins


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   block: int = 50_000) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids and then `end_id`. One longer than `capacity`
    is cut into pieces of that length, the last one shorter. Pieces are packed
    in blocks of about `block` documents, dealt out evenly whatever their keys.
    A null text counts as empty and gives the end alone, repeated rows are each
    packed, other columns are ignored, and an empty table gives no rows.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    blocks = max(1, -(-documents.count() // block))
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = memoryview(encoder.encode(text.as_py()) + end)
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [batch["doc_id"].type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
        if rows is None:
            return
        lengths = rows["length"].to_pylist()
        sequence, offset = [0] * len(lengths), [0] * len(lengths)
        first = TaskContext.get().partitionId() << 40
        for number, packed in enumerate(best_two_fit(lengths, capacity)):
            at = 0
            for piece in packed:
                sequence[piece], offset[piece] = first + number, at
                at += lengths[piece]
        rows = rows.append_column("sequence_id", pa.array(sequence, pa.int64())).append_column("offset", pa.array(offset, pa.int64()))
        yield from rows.to_batches()

    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    pieces = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(encode, schema)
    return pieces.repartition(blocks).mapInArrow(pack, f"{schema}, sequence_id long, offset long")
