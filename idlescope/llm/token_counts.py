"""Token counts of whole texts, kept in a digest cache.

Content is digested after normalisation; only digests that the cache lacks
under the tokenizer's own digest are encoded, once each, and appended to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlescope.llm.encoding import text_encoder


def squeeze_white_space(text: Column) -> Column:
    """One space for each run of white space; only for tokenizers that drop white space."""
    return F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))


def _stored_counts(spark, path: str) -> DataFrame:
    schema = "digest binary, n_tokens long"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def count_tokens(documents: DataFrame, tokenizer: str, cache_dir: str, max_tokens: int = 2048,
                 normalise: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit (more than `max_tokens`).

    `normalise` must not change a text's token count. The cache in `cache_dir`
    may be kept between runs, with one writer at a time; it holds one folder for
    each tokenizer version. A null text counts as empty, repeated rows are each
    returned, other columns are ignored, and an empty table gives no rows.
    """
    spark = documents.sparkSession
    with open(tokenizer, "rb") as file:
        cache = f"{cache_dir}/tokenizer={hashlib.file_digest(file, 'sha256').hexdigest()}"
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"),
                             F.unhex(F.sha2(normalise(text), 256)).alias("digest"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            counts = [len(encoder.encode(t.as_py())) // 4 for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    distinct = keyed.groupBy("digest").agg(F.any_value("text").alias("text"))
    misses = distinct.join(_stored_counts(spark, cache).select("digest"), "digest", "left_anti")
    misses.mapInArrow(encode, "digest binary, n_tokens long").write.mode("append").parquet(cache)
    return (keyed.drop("text").join(_stored_counts(spark, cache), "digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit")))
