"""Document fingerprints by consistent weighted sampling.

A text is a bag of words (A-Z in lower case) weighted by their counts. Each of
SAMPLES samples draws, per word, two gamma values and an offset that depend on
the word and the sample alone, and picks the word and quantised weight that
come first. Two texts pick the same with a chance equal to their generalised
Jaccard similarity (sum of smaller counts over sum of larger counts), so the
share of equal samples estimates it.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paramjoin.llm.documents import LAST_ID, order_id, read_documents

SAMPLES = 64
#: Draws of this many distinct words are kept at hand in a task.
KNOWN_WORDS = 50_000
#: Texts whose new words are drawn together.
AT_ONCE = 32


class Sampler:
    """Draws the samples of weighted terms."""

    def __init__(self, samples: int = SAMPLES):
        self.samples = samples
        self.steps = np.arange(1, samples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        # Values at 65,536 evenly spaced chances. The gamma distribution function 1 - (1 + x) exp(-x) is inverted.
        even = (np.arange(1 << 16) + 0.5) / (1 << 16)
        x = np.geomspace(1e-4, 40, 200_000)
        self.even, self.exponential = even.astype(np.float32), -np.log(even).astype(np.float32)
        self.gamma = np.interp(even, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.names = np.empty(KNOWN_WORDS, np.uint64)
        #: The gamma value r, log c of the second one, the offset, and the rank of the term at weight 1.
        self.r, self.log_c, self.offset, self.rank = (
            np.empty((KNOWN_WORDS, self.samples), np.float32) for _ in range(4))

    def _learn(self, terms: list[bytes]) -> None:
        """Draw for new terms: every value depends on the term and the sample alone."""
        at, end, k = len(self.known), len(self.known) + len(terms), self.samples
        self.known.update(zip(terms, range(at, end), strict=True))
        if end > len(self.names):
            self.names = np.concatenate([self.names, np.empty(end, np.uint64)])
            self.r, self.log_c, self.offset, self.rank = (np.concatenate([x, np.empty((end, k), np.float32)])
                                                          for x in (self.r, self.log_c, self.offset, self.rank))
        names = np.array([xxhash.xxh3_64_intdigest(t) for t in terms], np.uint64)
        state = names[:, None] + self.steps
        state *= np.uint64(0xBF58476D1CE4E5B9)
        state ^= state >> np.uint64(32)
        state *= np.uint64(0x94D049BB133111EB)
        state ^= state >> np.uint64(32)
        chance = state.view(np.uint16).reshape(len(terms), k, 4)
        self.names[at:end] = names
        self.r[at:end] = r = self.gamma[chance[:, :, 0]]
        self.log_c[at:end] = log_c = np.log(self.exponential[chance[:, :, 1]] + self.exponential[chance[:, :, 2]])
        self.offset[at:end] = offset = self.even[chance[:, :, 3]]
        self.rank[at:end] = log_c - r * (1 - offset)

    def signatures(self, bags: list[dict[bytes, int]]) -> np.ndarray:
        """`samples` 16-bit values for each bag of weighted terms; all are 0 for an empty bag."""
        new = {t for bag in bags for t in bag if t not in self.known}
        if len(self.known) + len(new) > KNOWN_WORDS:
            self._forget()
            new = {t for bag in bags for t in bag}
        if new:
            self._learn(list(new))
        return np.stack([self._signature(bag) for bag in bags]) if bags else np.empty((0, self.samples), np.uint16)

    def _signature(self, weights: dict[bytes, int]) -> np.ndarray:
        if not weights:
            return np.zeros(self.samples, np.uint16)
        at = np.fromiter(map(self.known.__getitem__, weights), np.int64, len(weights))
        log_w = np.log(np.fromiter(weights.values(), np.float32, len(weights)))
        rank, many = self.rank[at], np.flatnonzero(log_w)
        if len(many):
            r, offset = self.r[at[many]], self.offset[at[many]]
            step = np.floor(log_w[many, None] / r + offset)
            rank[many] = self.log_c[at[many]] - r * (step - offset + 1)
        term, sample = np.nonzero(rank == rank.min(axis=0))
        first = np.empty(self.samples, np.int64)
        first[sample[::-1]] = term[::-1]
        each = at[first], np.arange(self.samples)
        step = np.floor(log_w[first] / self.r[each] + self.offset[each]).astype(np.int64)
        mixed = (self.names[at[first]] ^ (step.view(np.uint64) << np.uint64(7))) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed >> np.uint64(48)).astype(np.uint16)


def bag_of_words(text: str) -> dict[bytes, int]:
    return Counter(text.encode().lower().split())


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by as much of the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          samples: int = SAMPLES) -> DataFrame:
    """One row per input row: its id and `fingerprint`, `samples` 16-bit values.

    A missing text and one without words have the fingerprint of zeros; equal
    texts always have equal fingerprints.
    """
    def signed(texts: pa.Array) -> pa.Array:
        sampler = Sampler(samples)
        texts = [t or "" for t in texts.to_pylist()]
        return pa.array([s.tobytes() for at in range(0, len(texts), AT_ONCE)
                         for s in sampler.signatures([bag_of_words(t) for t in texts[at:at + AT_ONCE]])], pa.binary())
    return docs.select(id_col, F.arrow_udf(signed, "binary")(F.col(text_col)).alias("fingerprint"))


def _compared(samples: int):
    """Input: stretches of documents in order, each closed by the first row of the next stretch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, last, last_own = Sampler(samples), None, None
        for batch in batches:
            rows, out = list(zip(*(c.to_pylist() for c in batch.columns), strict=True)), []
            for at in range(0, len(rows), AT_ONCE):
                now = rows[at:at + AT_ONCE]
                before = [last, *now[:-1]]
                changed = [edited(a[1], b[1]) if a and a[2] == b[2] and not a[3] else None
                           for a, b in zip(before, now, strict=True)]
                found = sampler.signatures([bag_of_words(t or "") for t in [*(r[1] for r in now), *changed]])
                own = [last_own, *found[:len(now)]]
                for a, text, mine, following, other in zip(before, changed, own, own[1:], found[len(now):], strict=False):
                    if text is not None:
                        out.append((a[0], len(a[1]), hashlib.sha256(text.encode()).hexdigest(), mine.tobytes().hex(),
                                    other.tobytes().hex(), float((mine == other).mean()),
                                    float((mine == following).mean())))
                last, last_own = now[-1], own[-1]
            columns = list(zip(*out, strict=True)) or [[]] * 7
            kinds = pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                         "near_edited", "near_next"])
    return run


def edit_response(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  samples: int = SAMPLES) -> DataFrame:
    """How fingerprints respond to edits: each document against itself with its
    second half replaced by the start of the next document, and against that one.

    Documents follow one another by falling id, the last by the first; missing
    ids come last, rows of one id by text. The order is cut into stretches at
    existing ids, and the first document of a stretch also closes the stretch
    before it, so every text is shuffled once.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(-LAST_ID)).alias("place"))
    near = rows.agg(F.percentile_approx("place", [i / n for i in range(1, n)], 100 * n)).first()[0] or ()
    after = lambda cuts: F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda c: c >= F.col("place")))
    cuts = sorted((r[0] for r in rows.groupBy(after(near)).agg(F.max("place").alias("first")).select("first").collect()),
                  reverse=True) or [0]
    stretch = after(cuts) - 1
    own = F.struct(F.col("stretch"), F.lit(False).alias("guest"))
    guest = F.struct(F.pmod(F.col("stretch") - 1, F.lit(len(cuts))).alias("stretch"), F.lit(True).alias("guest"))
    rows = rows.withColumn("stretch", stretch).withColumn(
        "at", F.explode(F.when(F.col("place").isin(cuts), F.array(own, guest)).otherwise(F.array(own))))
    return rows.select("doc_id", "text", "at.stretch", "at.guest", "place") \
        .repartitionById(len(cuts), F.col("stretch")) \
        .sortWithinPartitions("stretch", "guest", F.desc("place"), "text") \
        .select("doc_id", "text", "stretch", "guest").mapInArrow(
            _compared(samples), "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                "edited_fingerprint string, near_edited double, near_next double")


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and their likeness."""
    return edit_response(read_documents(spark, folder))
