"""Language identification by prediction with partial matching.

Each language has a tree of byte contexts of up to ORDER bytes with the counts
of the bytes that followed. A byte costs minus the logarithm of its share in
the longest known context; a byte not seen there pays the context's escape
probability (distinct followers over followers plus distinct followers) and is
looked up one byte shorter, down to an even choice of 256. The counts stay
frozen while texts are scored; contexts don't exclude one another's bytes. The
language that codes the whole text in the fewest bits wins.

Training takes at most TRAIN_DOCS documents per language, the first by a hash
of their id, read whole. The model's size follows that sample, not the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paramjoin.llm.documents import read_documents

ORDER = 4
TRAIN_DOCS = 600
UNKNOWN = "und"
#: Bytes are counted and scored in blocks of this size; a longer text is cut.
BLOCK_BYTES = 1 << 20


class Level(NamedTuple):
    """Contexts of one length: bits per (context, byte) and per escape, a column for each language."""
    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


def pieces(texts: list[str]) -> Iterator[tuple[int, bytes]]:
    """The number of each text with its bytes, at most BLOCK_BYTES at a time, each piece after the ORDER bytes before it."""
    for i, text in enumerate(texts):
        data = b"\n" * ORDER + text.lower().encode()
        for at in range(0, max(1, len(data) - ORDER), BLOCK_BYTES):
            yield i, data[at:at + BLOCK_BYTES + ORDER]


def blocks(texts: list[str]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Pieces of texts together, up to BLOCK_BYTES."""
    owners, data, size = [], [], 0
    for i, piece in pieces(texts):
        if data and size + len(piece) > BLOCK_BYTES:
            yield owners, data
            owners, data, size = [], [], 0
        owners.append(i)
        data.append(piece)
        size += len(piece)
    if data:
        yield owners, data


def grams(data: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ORDER bytes before it as one number, and where each piece starts."""
    starts = np.cumsum([0] + [len(d) for d in data[:-1]])
    joined = np.frombuffer(b"".join(data), np.uint8).astype(np.uint64)
    out = joined.copy()
    for back in range(1, ORDER + 1):
        out[back:] |= joined[:-back] << np.uint64(8 * back)
    return out, starts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            for _, piece in pieces([text]):
                keys, n = np.unique(grams([piece])[0][ORDER:], return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(keys), pa.string()), keys.view(np.int64), n],
                                      names=["lang", "gram", "n"])


def _levels(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> list[Level]:
    """Code lengths from the counts of the longest contexts, shortest contexts first."""
    lower_bits = None
    out: list[Level] = []
    for order in range(ORDER + 1):
        mask = np.uint64((1 << 8 * (order + 1)) - 1)
        own = []
        for keys, n in counts.values():
            short, at = np.unique(keys & mask, return_inverse=True)
            own.append((short, np.bincount(at, weights=n)))
        known = np.unique(np.concatenate([k for k, _ in own]))
        contexts = np.unique(known >> np.uint64(8))
        escapes = np.zeros((len(contexts), len(own)), np.float32)
        bits = np.full((len(known), len(own)), 8.0, np.float32) if lower_bits is None else lower_bits(known)
        for lang, (keys, n) in enumerate(own):
            at = np.searchsorted(contexts, keys >> np.uint64(8))
            total, kinds = np.bincount(at, n, len(contexts)), np.bincount(at, minlength=len(contexts))
            seen = total > 0
            escapes[seen, lang] = np.log2((total + kinds)[seen] / kinds[seen])
            bits[:, lang] += escapes[np.searchsorted(contexts, known >> np.uint64(8)), lang]
            bits[np.searchsorted(known, keys), lang] = np.log2((total + kinds)[at] / n)
        out.append(Level(known, bits, contexts, escapes))
        lower_bits = lambda g, upto=tuple(out): code_lengths(list(upto), g)
    return out


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def code_lengths(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """Bits that each language needs for each byte in its context."""
    bits = np.zeros((len(keys), levels[0].bits.shape[1]), np.float32)
    left = np.arange(len(keys))
    for order in reversed(range(len(levels))):
        level, own = levels[order], keys[left] & np.uint64((1 << 8 * (order + 1)) - 1)
        at, hit = _find(level.grams, own)
        bits[left[hit]] += level.bits[at[hit]]
        left, own = left[~hit], own[~hit]
        at, hit = _find(level.contexts, own >> np.uint64(8))
        bits[left[hit]] += level.escapes[at[hit]]
    bits[left] += 8.0
    return bits


def train(labelled: DataFrame, docs_per_language: int = TRAIN_DOCS) -> tuple[list[str], list[Level]]:
    """Languages and their context trees, from rows of (doc_id, text, lang)."""
    rows = labelled.where("lang is not null and text is not null")
    turn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = rows.select("doc_id", "lang").withColumn("turn", F.row_number().over(turn)) \
        .where(F.col("turn") <= docs_per_language).select("doc_id", "lang").distinct()
    counts = rows.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text") \
        .mapInArrow(_count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")) \
        .toArrow().combine_chunks()
    langs = sorted(set(counts["lang"].to_pylist()))
    of = np.searchsorted(np.array(langs, dtype=object), counts["lang"].to_numpy(zero_copy_only=False)) if langs else []
    keys, n = counts["gram"].to_numpy().view(np.uint64), counts["n"].to_numpy()
    return langs, _levels({lang: (keys[of == i], n[of == i]) for i, lang in enumerate(langs)}) if langs else []


def _score(langs: list[str], levels: list[Level], texts: pa.Array) -> pa.StructArray:
    """The language that codes each text in the fewest bits, and its share of the likelihood."""
    bits = np.zeros((len(texts), len(langs)))
    for owners, data in blocks([t or "" for t in texts.to_pylist()]):
        keys, starts = grams(data)
        unique, back = np.unique(keys, return_inverse=True)
        own = code_lengths(levels, unique)[back]
        for k in range(ORDER):
            own[starts + k] = 0
        np.add.at(bits, owners, np.add.reduceat(own, starts, axis=0, dtype=np.float64))
    best = bits.argmin(axis=1)
    behind = np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)
    return pa.StructArray.from_arrays([pa.array([langs[b] for b in best], pa.string()),
                                       pa.array(1 / np.exp2(-behind).sum(axis=1))], ["lang", "score"])


def _scorer(shared):
    def score(texts: pa.Array) -> pa.Array:
        return _score(*shared.value, texts)
    return F.arrow_udf(score, "struct<lang:string,score:double>")


def predict_language(docs: DataFrame, model: tuple[list[str], list[Level]], text_col: str = "text") -> DataFrame:
    """One row per input row: `row` (the input row), `lang_pred` and `score`, the
    winner's share of the likelihood. A text that is missing or has no letter,
    and any text under a model of no languages, is `und` with score 0."""
    text = F.col(text_col)
    row = F.struct("*").alias("row")
    if not model[0]:
        return docs.select(row, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    guess = _scorer(docs.sparkSession.sparkContext.broadcast(model))(text)
    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return docs.select(row, letters.alias("letters"), guess.alias("guess")).select(
        "row", F.when(F.col("letters"), F.col("guess.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("guess.score")).otherwise(0.0).alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept from training; a missing id is never held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language and score per document; the held-out quarter never trains the model."""
    docs = read_documents(spark, folder)
    model = train(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return predict_language(docs.select("doc_id", "text"), model).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score")
