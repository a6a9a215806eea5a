"""Byte-level BPE of whole texts, long ones in parallel.

A long text is halved until each part is short. The parts are encoded as
separate rows, and neighbours are joined pair by pair up the tree: a window of
tokens around the join is encoded again, and grows until it starts as the left
side's tokens do and ends as the right side's do.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope.llm.encoding import TextEncoder, byte_characters, text_encoder

_AGREEING = 4
_RESULT = "n_tokens long, ids_sha256 string, decoded_sha256 string"


@functools.lru_cache(maxsize=2)
def token_bytes(tokenizer: str) -> list[bytes]:
    """The bytes each id stands for."""
    encoder, to_byte = text_encoder(tokenizer), {c: b for b, c in enumerate(byte_characters())}
    vocabulary = encoder.tokenizer.get_vocab(with_added_tokens=True)
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        table[i] = token.encode() if token in encoder.special else bytes(to_byte[c] for c in token)
    return table


def join_ids(left: list[int], right: list[int], encoder: TextEncoder, table: list[bytes], window: int = 16) -> list[int]:
    """Ids of two neighbouring texts' concatenation, from the ids of each."""
    if not left or not right:
        return left or right
    while True:
        a, b = left[-window:], right[:window]
        left_whole, right_whole = len(a) == len(left), len(b) == len(right)
        try:
            text = b"".join(table[i] for i in a + b).decode()
        except UnicodeDecodeError:  # an end of the window cuts a character
            window += 1
            continue
        new = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        if (left_whole or new[:_AGREEING] == a[:_AGREEING]) and (right_whole or new[-_AGREEING:] == b[-_AGREEING:]):
            return left[:len(left) - len(a)] + new + right[len(b):]
        window *= 2


def encode_tree(parts: list[list[int]], encoder: TextEncoder, table: list[bytes]) -> list[int]:
    """Joins the ids of consecutive parts pair by pair."""
    while len(parts) > 1:
        pairs = [join_ids(parts[i], parts[i + 1], encoder, table) for i in range(0, len(parts) - 1, 2)]
        parts = pairs + parts[len(pairs) * 2:]
    return parts[0] if parts else []


def halves(text: str, longest: int) -> list[str]:
    """Consecutive parts of at most `longest` characters, by repeated halving."""
    if len(text) <= longest:
        return [text]
    middle = len(text) // 2
    return halves(text[:middle], longest) + halves(text[middle:], longest)


def _summary(ids: bytes, table: list[bytes]) -> tuple[int, str, str]:
    decoded = b"".join(map(table.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")
    return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


def encode_and_decode(documents: DataFrame, tokenizer: str, longest_part: int = 32_768) -> DataFrame:
    """One row per document: doc_id, n_tokens, and digests of its ids and of the text decoded from them.

    Texts over `longest_part` characters are encoded in parts. A null text
    counts as empty, repeated rows are each returned, other columns are
    ignored, and an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    documents = documents.select("doc_id", text.alias("text"))
    is_long = F.char_length("text") > longest_part

    def encode_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = text_encoder(tokenizer), token_bytes(tokenizer)
        for batch in batches:
            rows = [_summary(encoder.encode(t.as_py()), table) for t in batch["text"]]
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, whole in zip(batch["digest"], batch["text"], strict=True):
                parts = halves(whole.as_py(), longest_part)
                yield pa.RecordBatch.from_pydict({"digest": [digest.as_py()] * len(parts), "part": pa.array(range(len(parts)), pa.int32()), "text": parts})

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            ids = pa.array([encoder.encode(t.as_py()) for t in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["digest"], batch["part"], ids], ["digest", "part", "ids"])

    def join_parts(group: pa.Table) -> pa.Table:
        encoder, table = text_encoder(tokenizer), token_bytes(tokenizer)
        parts = [list(memoryview(ids.as_py()).cast("I")) for ids in group.sort_by("part")["ids"]]
        ids = encode_tree(parts, encoder, table)
        n, first, second = _summary(memoryview(bytes().join(i.to_bytes(4, "little") for i in ids)).tobytes(), table)
        return pa.table({"digest": [group["digest"][0].as_py()], "n_tokens": [n], "ids_sha256": [first], "decoded_sha256": [second]})

    short = documents.where(~is_long).mapInArrow(encode_short, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {_RESULT}")
    long = documents.where(is_long).withColumn("digest", F.unhex(F.sha2("text", 256)))
    parts = long.select("digest", "text").mapInArrow(cut, "digest binary, part int, text string").dropDuplicates(["digest", "part"])
    joined = (parts.mapInArrow(encode_parts, "digest binary, part int, ids binary")
              .groupBy("digest").applyInArrow(join_parts, f"digest binary, {_RESULT}"))
    return short.unionByName(long.select("doc_id", "digest").join(joined, "digest").drop("digest"))
