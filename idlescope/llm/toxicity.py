"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

The unlabelled text is a sample of all documents, most of which nobody has
judged. Some of them are toxic, so they can't stand for clean text as they are.
Training minimises the non-negative risk of positive-unlabelled learning: the
share of toxic documents expected among them corrects the loss on them, and what
is left of that loss may not fall below zero.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlescope.session import checkpoint_root

_MARKS = string.punctuation + "«»“”„…¡¿"
_STARTS = (3, 4, 5, 6)
_REMEMBERED = 1_000_000


def word_features(word: str) -> list[str]:
    """The word without case and marks, and how it starts (word stems)."""
    word = word.strip(_MARKS)
    return [word, *(word[:n] + "-" for n in _STARTS if len(word) > n)] if word else []


def pu_risk(score: np.ndarray, toxic: np.ndarray, sampled: np.ndarray, prior: float) -> tuple[float, np.ndarray]:
    """Non-negative risk of logistic scores, and the slope to follow for each document.

    `toxic` marks the confirmed examples, `sampled` the unlabelled text, of which
    a share of `prior` is toxic; a document may be both. Where the estimated loss
    on clean text is below zero, it counts as zero, and the slope leads back up
    instead of further down.
    """
    positive, unlabelled = toxic / toxic.sum(), sampled / sampled.sum()
    chance, as_toxic, as_clean = 1 / (1 + np.exp(-np.clip(score, -50, 50))), np.logaddexp(0, -score), np.logaddexp(0, score)
    on_clean = unlabelled @ as_clean - prior * (positive @ as_clean)
    slope_on_clean = (unlabelled - prior * positive) * chance
    if on_clean < 0:
        return prior * (positive @ as_toxic), -slope_on_clean
    return prior * (positive @ as_toxic) + on_clean, prior * positive * (chance - 1) + slope_on_clean


def non_negative_pu(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, sampled: np.ndarray, n_features: int, prior: float,
                    steps: int = 500, rate: float = 0.05, shrink: float = 1e-3) -> np.ndarray:
    """Weights of a logistic classifier, the last one its bias. `rows` and `columns` say which document has which feature."""
    weights = np.zeros(n_features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        _, slope = pu_risk(np.bincount(rows, weights[columns], len(toxic)) + weights[-1], toxic, sampled, prior)
        gradient = np.append(np.bincount(columns, slope[rows], n_features), slope.sum()) + shrink * np.append(weights[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return weights


def _sampled(ids: DataFrame, n: int, max_rows: int) -> DataFrame:
    """About `max_rows` of n documents, always the same ones."""
    return ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * max_rows / max(n, max_rows))


def _train(documents: DataFrame, known: DataFrame, in_training: Column, prior: float | None, max_rows: int, n_features: int,
           models: int) -> tuple[dict[str, float], float]:
    """Weight of each feature, and the bias. Without toxic examples or unlabelled text every document scores near zero."""
    share, n_toxic = known.agg(F.avg("toxic"), F.sum("toxic")).first()
    if not share:
        return {}, -20.0
    prior = min(prior or share, 0.99)
    ids = documents.where(in_training).select("doc_id")
    sample = (_sampled(known.where("toxic = 1").select("doc_id"), n_toxic, max_rows).withColumns({"toxic": F.lit(1), "sampled": F.lit(0)})
              .unionByName(_sampled(ids, ids.count(), max_rows).withColumns({"toxic": F.lit(0), "sampled": F.lit(1)}))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.max("sampled").alias("sampled")))
    # At most about twice max_rows ids, so small enough for every task.
    examples = documents.join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic", "sampled").checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        among = Counter(), Counter()
        for batch in batches:
            for text, *kinds in zip(*(batch[c].to_pylist() for c in ("text", "toxic", "sampled")), strict=True):
                found = {f for word in set(text.lower().split()) for f in word_features(word)}
                for counts, is_kind in zip(among, kinds, strict=True):
                    if is_kind:
                        counts.update(found)
        features = list(among[0] | among[1])
        yield pa.RecordBatch.from_pydict({"feature": pa.array(features, pa.string()), **{
            name: pa.array([counts[f] for f in features], pa.int64()) for name, counts in zip(("toxic", "sampled"), among, strict=True)}})

    toxic, sampled = examples.agg(F.sum("toxic"), F.sum("sampled")).first()
    if not toxic or not sampled:
        return {}, -20.0
    lift = F.col("toxic") / toxic / ((F.col("sampled") + 1) / (sampled + 1))
    chosen = (examples.select("text", "toxic", "sampled").mapInArrow(count, "feature string, toxic long, sampled long")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("sampled").alias("sampled"))
              .where(F.col("toxic") >= 3).orderBy((F.col("toxic") * F.log(lift)).desc(), "feature").limit(n_features).collect())
    position = {row["feature"]: i for i, row in enumerate(chosen)}

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({position[f] for word in set(text.lower().split()) for f in word_features(word) if f in position})
                     for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(found, pa.list_(pa.int32()))], [*kept, "features"])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        toxic, sampled = group["toxic"].to_numpy(bool), group["sampled"].to_numpy(bool)
        if not toxic.any() or not sampled.any():
            return pd.DataFrame({"weights": []})
        rows = np.repeat(np.arange(len(group)), group["features"].str.len())
        columns = np.concatenate([*group["features"]]).astype(np.int64)
        return pd.DataFrame({"weights": [non_negative_pu(rows, columns, toxic, sampled, len(position), prior)]})

    share_of_rows = F.pmod(F.xxhash64("doc_id", F.lit("model")), F.lit(max(1, min(models, toxic // 300)))).cast("int")
    kept = ["model", "toxic", "sampled"]
    weights = (examples.select(share_of_rows.alias("model"), "toxic", "sampled", "text")
               .mapInArrow(mark, "model int, toxic int, sampled int, features array<int>")
               .groupBy("model").applyInPandas(fit, "weights array<double>").collect())
    if not weights:
        return {}, -20.0
    average = np.mean([row["weights"] for row in weights], axis=0)
    return {feature: float(average[i]) for feature, i in position.items()}, float(average[-1])


def toxicity_scores(documents: DataFrame, labels: DataFrame, prior: float | None = None, folds: int = 5, held_out: int = 0,
                    max_rows: int = 25_000, n_features: int = 1000, models: int = 3, also: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on), then the columns named in `also`.

    Learns from documents outside the held-out fold, crc32(doc_id) mod `folds` =
    `held_out`: from those that `labels` (doc_id, toxic) marks as toxic, and from
    all as unlabelled text, on samples of about `max_rows` of each. `prior` is
    the toxic share of that text, by default that of the labels outside the fold.
    Every document is scored on its whole text. `models` classifiers each learn
    from their own part of the samples.

    A null text counts as empty and gets the score of a text without signs,
    null labels are ignored, repeated rows are each returned, other columns are
    ignored, and an empty table gives no rows.
    """
    checkpoint_root(documents.sparkSession)
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds
    returned = ["doc_id", *also]
    types = "".join(f"`{c}` {documents.schema[c].dataType.simpleString()}, " for c in returned)
    documents = documents.select(*returned, F.coalesce("text", F.lit("")).alias("text"))
    known = labels.where(fold != held_out).where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    weights, bias = _train(documents, known, fold != held_out, prior, max_rows, n_features, models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain: set[str] = set()  # words without any feature that counts
        for batch in batches:
            scores = []
            for text in batch["text"]:
                found = set()
                for word in set(text.as_py().lower().split()).difference(plain):
                    if signs := [f for f in word_features(word) if f in weights]:
                        found.update(signs)
                    elif len(plain) < _REMEMBERED:
                        plain.add(word)
                scores.append(bias + sum(weights[f] for f in sorted(found)))
            chance = 1 / (1 + np.exp(-np.clip(scores, -50, 50)))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in returned), pa.array(chance, pa.float64())], [*returned, "score"])

    return documents.mapInArrow(score, f"{types}score double").select(
        "doc_id", (fold == held_out).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), *also)
