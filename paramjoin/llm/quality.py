"""Quality rules: fixed limits, then boosted trees over document statistics.

A document fails at once if it has too few words or repeats itself too much.
The others are judged by gradient-boosted trees trained on labelled documents.
More symbols, shouting, repeats and duplicate lines can only lower a score:
the trees are constrained so. Statistics and scores are computed row by row,
over whole texts; nothing is shuffled but the small training sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paramjoin.llm import boosted_trees
from paramjoin.llm.documents import read_documents, text_bytes

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: The trees are trained on at most this many labelled documents, the first by a hash of their id.
TRAIN_DOCS = 8000
#: A document is rejected below this estimated chance of good quality, so that doubtful ones stay.
LEAST_CHANCE = 0.2

_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MORE = ("n_bytes", "n_letters", "n_upper", "n_digits", "n_marks", "n_lines", "n_distinct")
#: Features of the trees and whether more of each can only raise (1) or lower (-1) the score.
SIGNS = {"log_words": 0, "word_length": 0, "symbols": -1, "upper": -1, "digits": -1, "marks": -1,
         "dup_lines": -1, "repeats": -1, "letters": 1, "line_words": 0, "distinct": 0}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
    pairs = np.unique(ids[:-1] * len(known) + ids[1:], return_inverse=True)[1]
    _, at, n = np.unique(pairs[:-1] * len(known) + ids[2:], return_inverse=True, return_counts=True)
    again = np.zeros(len(words), bool)
    starts = np.flatnonzero(n[at] > 1)
    for k in range(3):
        again[starts + k] = True
    return int(again.sum())


def statistics(text: bytes) -> tuple[int, ...]:
    """COUNTS and further counts of one text."""
    without = lambda chars: len(text) - len(text.translate(None, chars))
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    solid = text.translate(None, _SPACE)
    return (len(words), len(solid.decode(errors="replace")), without(_SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), len(text), without(_LETTERS), without(_UPPER), without(b"0123456789"),
            without(b"!?"), len(lines), len(set(words)))


def _counted(texts: pa.Array) -> pa.Array:
    rows = np.array([statistics(t.as_py()) for t in texts], np.int64).reshape(len(texts), len(COUNTS + _MORE))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], list(COUNTS + _MORE))


def _features(stats: pa.Array) -> np.ndarray:
    n = {name: stats.field(name).to_numpy().astype(float) for name in COUNTS + _MORE}
    size, words = np.maximum(n["n_bytes"], 1), np.maximum(n["n_words"], 1)
    return np.stack([np.log1p(n["n_words"]), n["word_chars"] / words, n["n_symbols"] / size,
                     n["n_upper"] / np.maximum(n["n_letters"], 1), n["n_digits"] / size, n["n_marks"] / size,
                     n["n_dup_lines"] / np.maximum(n["n_lines"], 1), n["n_repeat_words"] / words,
                     n["n_letters"] / size, n["n_words"] / np.maximum(n["n_lines"], 1),
                     n["n_distinct"] / words], axis=1)


def document_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per input row: `row` (the input row) and `stats`. A missing text counts as empty."""
    kind = f"struct<{','.join(f'{c}:bigint' for c in COUNTS + _MORE)}>"
    return docs.select(F.struct("*").alias("row"), F.arrow_udf(_counted, kind)(text_bytes(text_col)).alias("stats"))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAIN_DOCS) -> boosted_trees.Trees | None:
    """Trees from rows of (doc_id, text) and (doc_id, quality 0 or 1); None unless both labels occur."""
    chosen = labels.where("doc_id is not null and quality is not null").groupBy("doc_id") \
        .agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("quality").alias("quality"))
    sample = document_statistics(sample).select("row.doc_id", "row.quality", "stats").toArrow().combine_chunks()
    labels = sample["quality"].to_numpy()
    if len(np.unique(labels)) < 2:
        return None
    order = np.argsort(sample["doc_id"].to_numpy())
    return boosted_trees.fit(_features(sample["stats"].combine_chunks())[order], labels[order], list(SIGNS.values()))


def judge(docs: DataFrame, trees: boosted_trees.Trees | None, text_col: str = "text",
          least_chance: float = LEAST_CHANCE) -> DataFrame:
    """One row per input row: `row` (the input row), `stats`, `base_failed` and `kept`.

    A missing or empty text has no words and fails. Without trees the fixed
    limits decide alone.
    """
    failed = (F.col("stats.n_words") < LEAST_WORDS) | (
        100 * F.col("stats.n_repeat_words") > MOST_REPEATED_PERCENT * F.col("stats.n_words"))
    good = F.lit(True)
    if trees:
        shared = docs.sparkSession.sparkContext.broadcast(trees)
        limit = float(np.log(least_chance / (1 - least_chance)))

        def verdict(stats: pa.Array) -> pa.Array:
            return pa.array(boosted_trees.predict(shared.value, _features(stats)) >= limit)
        good = F.arrow_udf(verdict, "boolean")("stats")
    return document_statistics(docs, text_col).select(
        "row", "stats", failed.alias("base_failed"), (~failed & good).alias("kept"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict per document, by trees trained on the labels table."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    trees = train(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    return judge(docs, trees).select("row.doc_id", *(f"stats.{c}" for c in COUNTS), "base_failed", "kept")
