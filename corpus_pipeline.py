"""Turns raw documents into packed training sequences.

Toxic documents go, then all but one of each group of near copies, then
passages that an earlier document already has. What is left is packed. Every
stage is written and read again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlescope.llm.encoding import tokenizer_path
from idlescope.llm.jobs import WORD_VOCABULARY
from idlescope.llm.packing import pack_documents
from idlescope.llm.simhash import near_duplicates
from idlescope.llm.suffix_dedup import remove_repeats
from idlescope.llm.toxicity import toxicity_scores
from idlescope.session import checkpoint_root, new_work_dir


def _unused_name(documents: DataFrame, name: str) -> str:
    """`name`, with underscores before it until no column is called so."""
    taken = {column.lower() for column in documents.columns}
    while name in taken:
        name = f"_{name}"
    return name


def _with_rows(documents: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a whole number of each row's own in the order of ids, null ones last, and the name of its column.

    It is doc_id itself where that is unique and never null. Other tables are
    sorted and stored once, so that the numbers stay the same.
    """
    checkpoint_root(documents.sparkSession)
    row = _unused_name(documents, "row")
    rows, ids = documents.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return documents.withColumn(row, F.col("doc_id")), row
    ordered = documents.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return ordered.withColumn(row, F.monotonically_increasing_id()).checkpoint(), row


def drop_toxic(spark: SparkSession, documents: DataFrame, input_dir: str) -> DataFrame:
    """Documents without those judged toxic, each row by its own text."""
    rows, row = _with_rows(documents)
    scores = toxicity_scores(rows, spark.read.parquet(f"{input_dir}/labels.parquet"), also=[row])
    return rows.join(scores.where("predicted = 1").select(row), row, "left_anti").drop(row)


def drop_near_copies(spark: SparkSession, documents: DataFrame, input_dir: str) -> DataFrame:
    """The first document, in the order of ids, of each group of near copies."""
    rows, row = _with_rows(documents)
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"))
    return rows.join(groups.where("doc_id = component_id").select(F.col("doc_id").alias(row)), row, "left_semi").drop(row)


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, input_dir: str) -> DataFrame:
    """Documents without passages that earlier ones have, with n_chars counted again. A character cut in two goes too."""
    rows, row = _with_rows(documents)
    left = _unused_name(rows, "left")
    kept = remove_repeats(rows.select(F.col(row).alias("doc_id"), "text"), whole_characters=True)
    joined = rows.drop("text").join(kept.select(F.col("doc_id").alias(row), F.col("kept").cast("string").alias(left)), row)
    changed = {"text": F.col(left), "n_chars": F.char_length(left).cast("long")}
    return joined.select(*(changed.get(c, F.col(f"`{c}`")).alias(c) for c in documents.columns))


def pack(spark: SparkSession, documents: DataFrame, input_dir: str) -> DataFrame:
    """Pieces of documents with their places in sequences of 2048 tokens."""
    return pack_documents(documents, tokenizer_path(WORD_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Applies all stages to the documents table of a folder."""
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, input_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
