"""The corpus jobs with their production settings, each over one folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlescope.llm.byte_bpe import digest_by_ranks
from idlescope.llm.collocations import collocations
from idlescope.llm.encoding import tokenizer_path
from idlescope.llm.lattice_lm import score_documents
from idlescope.llm.lattice_neighbours import near_vectors
from idlescope.llm.packing import pack_documents
from idlescope.llm.simhash import near_duplicates
from idlescope.llm.suffix_dedup import remove_repeats
from idlescope.llm.token_counts import count_tokens, squeeze_white_space
from idlescope.llm.toxicity import toxicity_scores
from idlescope.llm.tree_bpe import encode_and_decode
from idlescope.llm.winnowing import fingerprint_edits
from idlescope.session import new_work_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def _documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def run_token_counts(spark: SparkSession, input_dir: str, cache_dir: str | None = None) -> DataFrame:
    """Tokens of every document. Without a `cache_dir` to keep, the cache starts empty."""
    return count_tokens(_documents(spark, input_dir), tokenizer_path(WORD_VOCABULARY),
                        cache_dir or new_work_dir(spark, "token-counts"), normalise=squeeze_white_space)


def run_encode_and_decode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    return encode_and_decode(_documents(spark, input_dir), tokenizer_path(BYTE_VOCABULARY))


def run_pack_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document packed into training sequences."""
    return pack_documents(_documents(spark, input_dir), tokenizer_path(WORD_VOCABULARY))


def run_simhash_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits."""
    return near_duplicates(_documents(spark, input_dir))


def run_winnowing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Winnowed fingerprints of every document before and after an edit."""
    return fingerprint_edits(_documents(spark, input_dir))


def run_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    return toxicity_scores(_documents(spark, input_dir), spark.read.parquet(f"{input_dir}/labels.parquet"))


def run_near_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(spark.read.parquet(f"{input_dir}/embeddings.parquet"))


def run_lattice_likelihood(spark: SparkSession, input_dir: str) -> DataFrame:
    """Likelihood of every document under word counts and under the subword lattice."""
    return score_documents(_documents(spark, input_dir), tokenizer_path(PIECE_VOCABULARY))


def run_remove_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of the rest."""
    return remove_repeats(_documents(spark, input_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_encode_by_ranks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Token ids of every document by the merge ranks of a multilingual vocabulary, and the bytes decoded from them, as digests."""
    return digest_by_ranks(_documents(spark, input_dir), tokenizer_path(MULTILINGUAL_RANKS))


def run_collocations(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return collocations(_documents(spark, input_dir))
