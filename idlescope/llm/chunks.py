"""Documents dealt out in chunks of similar size, for work that pays off over many texts at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_chunks(documents: DataFrame, bytes_per_chunk: int) -> tuple[DataFrame, int, int]:
    """(doc_id, text, chunk), the number of chunks, and that of the buckets in which chunks should meet.

    A null text becomes empty. Buckets grow more slowly than chunks, as every
    chunk sends something to most of them.
    """
    text = F.coalesce("text", F.lit(""))
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = 1 + size // bytes_per_chunk
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int")
    return documents.select("doc_id", text.alias("text"), chunk.alias("chunk")), chunks, max(min(chunks, 64), chunks // 8)
