"""Phrases whose words come together more often than their frequencies suggest.

Counting every phrase of a corpus directly would shuffle each word several
times. Instead the text is parsed into chunks. Some words, picked by a hash of
the word alone, end one chunk and begin the next, so repeated text is cut into
the same chunks wherever it stands. Each distinct chunk is stored once with its
frequency, and phrases are counted inside it with that weight. A chunk also
holds the first words of the next one, so that no phrase is cut. It counts only
the phrases that begin before those, so none is counted twice.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idlescope.session import new_work_dir

_BREAK = re.compile(rb"[.,;:!?\n-\r]+")
_KEPT_KEYS = 400_000
_UNKNOWN_LANGUAGE, _ALL_WORDS = "und", ""


class _Triggers(dict):
    """Whether a word ends a chunk: about one word in twelve does. Remembered for each word."""

    def __missing__(self, word: bytes) -> bool:
        if len(self) > _KEPT_KEYS:
            self.clear()
        self[word] = found = zlib.crc32(word) % 12 == 0
        return found


def chunks_of(text: bytes, longest: int, triggers: dict[bytes, bool]) -> Iterator[bytes]:
    """Chunks of a text in lower case: words joined by spaces, then a tab and up to `longest` - 1 words of the next chunk."""
    for piece in _BREAK.split(text):
        words = piece.split()
        start = 0
        for end in [i for i, word in enumerate(words) if triggers[word]]:
            if end > start:
                yield b" ".join(words[start:end]) + b"\t" + b" ".join(words[end:end + longest - 1])
                start = end
        if words:
            yield b" ".join(words[start:]) + b"\t"


def phrases_of(chunk: bytes, longest: int) -> list[bytes]:
    """Phrases that begin in the chunk's own part, each as often as it occurs.

    Those of `longest` - 1 words are left out where a phrase of `longest` words begins with them.
    """
    own, _, ahead = chunk.partition(b"\t")
    words, n = own.split(b" ") + ahead.split(), own.count(b" ") + 1
    phrases = [b" ".join(words[i:i + longest]) for i in range(min(n, len(words) - longest + 2))]
    for size in range(1, longest - 1):
        phrases += words[:n] if size == 1 else [b" ".join(words[i:i + size]) for i in range(min(n, len(words) - size + 1))]
    return phrases


def _counted(keyed: Iterable[tuple[str, Iterable[bytes], int]]) -> Iterator[pa.RecordBatch]:
    """Sums the weights of equal keys before they are sent on, in bounded memory. Comes as (lang, keys, weight of each)."""
    def batches() -> Iterator[pa.RecordBatch]:
        for lang, counter in counters.items():
            keys = sorted(counter)  # neighbours begin alike, so that the shuffle compresses them well
            for i in range(0, len(keys), 50_000):
                part = keys[i:i + 50_000]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part)), pa.array(part, pa.binary()), pa.array(map(counter.__getitem__, part), pa.int64())],
                                                 ["lang", "key", "n"])
        counters.clear()

    counters = defaultdict(Counter)
    for i, (lang, keys, weight) in enumerate(keyed):
        counter = counters[lang]
        if weight == 1:
            counter.update(keys)
        else:
            for key in keys:
                counter[key] += weight
        if i % 1000 == 0 and sum(map(len, counters.values())) > _KEPT_KEYS:
            yield from batches()
    yield from batches()


def phrase_counts(documents: DataFrame, longest: int = 3, min_count: int = 1) -> DataFrame:
    """(lang, phrase, n) for every phrase of 1 to `longest` (3 or more) words in pieces between punctuation marks and line ends.

    The empty phrase has the number of all words. Phrases seen fewer than
    `min_count` times are left out, but not that number.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triggers = _Triggers()
        return _counted((lang.as_py(), chunks_of(text.as_py().lower(), longest, triggers), 1)
                        for batch in batches for lang, text in zip(*batch.columns, strict=True))

    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Iterable[bytes], int]]:
        for batch in batches:
            for lang, chunk, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                yield lang, phrases_of(chunk, longest), n
                yield lang, (b"",), n * (chunk[:chunk.index(b"\t")].count(b" ") + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted(weighted(batches))

    texts = documents.select(F.coalesce("lang", F.lit(_UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # Counts are summed before each shuffle already; dealing rows out first spares Spark doing so again, out of order.
    dictionary = (texts.mapInArrow(parse, "lang string, key binary, n long").repartition("lang", "key")
                  .groupBy("lang", "key").agg(F.sum("n").alias("n")))
    phrases = dictionary.mapInArrow(count, "lang string, key binary, n long").withColumn("key", F.col("key").cast("string"))
    # Dealt by all but the last word: then the phrases one word shorter are counted from the
    # longest ones where they are, without a shuffle of their own.
    start = F.substring_index("key", " ", longest - 1)
    dealt = phrases.repartition("lang", start).groupBy("lang", start.alias("start"), "key").agg(F.sum("n").alias("n"))
    # Counts of the longest phrases are complete here, so rare ones go on only as a part of their start's count.
    is_result = (F.col("key") != F.col("start")) & (F.col("n") >= min_count)
    none = F.lit(None).cast("string")
    parts = dealt.select("lang", "start", F.explode(F.when(is_result, F.array("key", none)).otherwise(F.array(none))).alias("whole"), "n")
    counts = parts.groupBy("lang", "start", "whole").agg(F.sum("n").alias("n"))
    return (counts.select("lang", F.coalesce("whole", "start").alias("phrase"), "n")
            .where((F.col("n") >= min_count) | (F.col("phrase") == _ALL_WORDS)))


def collocations(documents: DataFrame, longest: int = 3, min_count: int = 10, max_inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    `a` counts the phrase, `n` all words of the language. A phrase is cut in two
    where floor(1000000 * a * a / (l * r)) is smallest, with `l` and `r` the
    counts of both parts; that is its score. Phrases seen fewer than `min_count`
    times are left out, and so are those inside a longer such phrase that has at
    least `max_inside_percent` % of their count.

    A null text counts as empty, a null language as "und", repeated rows each
    count, other columns are ignored, and an empty table gives no rows. Ties in
    the score go to the more frequent phrase, then to the first in byte order.
    """
    spark = documents.sparkSession
    path = f"{new_work_dir(spark, 'collocations')}/frequent"
    # A part of a phrase is at least as frequent as the phrase, so rare phrases are needed no more.
    phrase_counts(documents, longest, min_count).write.parquet(path)
    frequent = spark.read.parquet(path)
    totals = frequent.where(F.col("phrase") == _ALL_WORDS).select("lang", "n")
    candidates = (frequent.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
                  .select("lang", "phrase", "words", F.col("n").alias("a")))
    scored = _with_weakest_cut(_without_parts(candidates, max_inside_percent), frequent)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _without_parts(candidates: DataFrame, max_inside_percent: int) -> DataFrame:
    """Candidates that don't mostly occur inside a single longer one."""
    size = F.size("words")
    inside = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: F.array_join(F.slice("words", start, length), " "))))
    longer = (candidates.where(size > 2).select("lang", F.explode(inside).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    mostly_inside = F.coalesce(F.col("longer") * 100 >= F.col("a") * max_inside_percent, F.lit(False))
    return candidates.join(longer, ["lang", "phrase"], "left").where(~mostly_inside)


def _with_weakest_cut(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) with the cut in two parts that scores lowest, the first of equals."""
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    parts = candidates.select("lang", "phrase", "a", "words", cut).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right"))
    counted = (parts.join(frequent.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
               .join(frequent.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    a, l, r = (f"CAST({count} AS DECIMAL(15, 0))" for count in ("a", "l", "r"))  # products can pass 64 bits
    score = F.expr(f"({a} * {a} * 1000000) DIV ({l} * {r})")
    weakest = counted.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    return weakest.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
