"""Removal of lines that several documents share.

A line's key is the line without surrounding ASCII white space, A-Z in lower
case. A key of at least MIN_LENGTH code points that several documents hold
stays only in the document with the smallest id.

Pass one fills two Bloom filters with the keys' hashes (see repeat_filter).
Pass two sends only the keys that may be repeats into the exact step: the
smallest document id per key, combined before the shuffle and matched in
pieces, so that a line in a third of all documents is no burden. The rest of the text is never shuffled
for the search; the lists of lines to drop then meet their documents once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paramjoin.llm.documents import order_id, read_documents, text_bytes
from paramjoin.llm.groups import with_smallest
from paramjoin.llm.repeat_filter import FILTER_BITS, maybe_repeated, repeat_filter

MIN_LENGTH = 10


def line_keys(text: bytes) -> list[bytes]:
    """The key of every line; bytes.lower and bytes.strip touch ASCII only."""
    return [line.strip() for line in text.lower().split(b"\n")]


def long_keys(text: bytes) -> list[bytes]:
    """Distinct keys long enough to be removed, in a fixed order."""
    return sorted(k for k in set(line_keys(text))
                  if len(k) >= MIN_LENGTH and (len(k) >= 4 * MIN_LENGTH or len(k.decode(errors="replace")) >= MIN_LENGTH))


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(k) for k in keys], dtype=np.uint64)


def _batch_hashes(batch: pa.RecordBatch) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *(_hashes(long_keys(t.as_py())) for t in batch.column(0))])


def _suspects(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = shared.value
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(*batch.columns, strict=True):
                own = long_keys(text.as_py())
                found = np.flatnonzero(maybe_repeated(packed, _hashes(own)))
                keys += [own[i] for i in found]
                ids += [doc.as_py()] * len(found)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], names=["id", "key"])
    return run


def _without(texts: pa.Array, drops: pa.Array) -> pa.Array:
    kept, n_lines, n_dropped = [], [], []
    for text, drop in zip(texts, drops, strict=True):
        text, drop = text.as_py(), drop.as_py()
        lines = text.split(b"\n")
        n_lines.append(len(lines))
        if drop:
            drop = set(drop)
            lines = [line for line in lines if line.lower().strip() not in drop]
            text = b"\n".join(lines)
        n_dropped.append(n_lines[-1] - len(lines))
        kept.append(text.decode(errors="replace"))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()),
                                       pa.array(n_dropped, pa.int64())], ["kept", "n_lines", "n_dropped"])


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per input row: `row` (the input row as a struct) and `lines`, a
    struct of the kept text, the number of lines before and the number dropped.

    A missing or empty text is one empty line. Rows that share a document id
    count as one document, as do all rows without an id, which come last.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(
        repeat_filter(docs.select(text_bytes(text_col).alias("text")), _batch_hashes, filter_bits))
    suspects = docs.select(order_id(id_col).alias("id"), text_bytes(text_col).alias("text")) \
        .mapInArrow(_suspects(shared), "id bigint, key binary")
    drops = with_smallest(suspects, "key", "id", "first").where("id > first") \
        .groupBy("id").agg(F.collect_set("key").alias("drop"))
    rows = docs.select(F.struct("*").alias("row"), order_id(id_col).alias("id"))
    # Marked so that a filter on the kept lines reads them instead of cutting every text a second time.
    without = F.arrow_udf(_without, "struct<kept:string,n_lines:bigint,n_dropped:bigint>").asNondeterministic()
    return rows.join(drops, "id", "left").select("row", without(text_bytes(f"row.{text_col}"), "drop").alias("lines"))


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before, lines dropped and a digest of the text that stays, per document."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return dedup_lines(docs).select("row.doc_id", "lines.n_lines", "lines.n_dropped",
                                    F.sha2("lines.kept", 256).alias("kept_sha256"))
