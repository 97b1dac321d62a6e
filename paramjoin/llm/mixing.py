"""Mixing sources to target weights by systematic sampling.

Each source has a target number of words. A document's expected number of
copies is its source's target over its source's size. The documents of a
source are laid in order of size; the expected copies are summed along that
order, one random offset per source is added, and a document is emitted once
for each whole number its stretch of the sum crosses. The copies of a source
thus meet its target to within about one document.

Positions come from a distributed ordering, and a source's target reaches its
documents by broadcast or in blocks of places, so a source holding a third of
all rows spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paramjoin.llm.documents import read_documents
from paramjoin.operators.model_join import fits_broadcast
from paramjoin.operators.seeding import dense_index

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2.0
#: Random offsets are multiples of 2^-16, so that whole rates stay exact.
_STEPS = 1 << 16
#: Up to this many sources go to every task; more meet their documents in blocks of BLOCK places.
MOST_BROADCAST = 10_000
BLOCK = 10_000


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; a missing text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Target words per source, from rows of (source, size).

    Sources in code point order, missing last, take the weights in turn. They
    divide `share` times all words by weight; a target above `most` times its
    source's size stops there, and the excess goes to the others by weight,
    until none is above. Each step is one aggregate over the sources.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    each = each.withColumn("missing", F.col("source").isNull())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int"))
    each = dense_index(each, ["missing", "source"], "position") \
        .select("source", "source_size", turn.alias("weight")).checkpoint()
    total = each.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = F.col("source_size") * most <= F.col("weight") * level
        fixed, free = each.agg(F.coalesce(F.sum(F.when(full, F.col("source_size") * most)), F.lit(0.0)),
                               F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        new = (share * total - fixed) / free if free else level
        if new <= level * (1 + 1e-12):
            break
        level = new
    return each.withColumn("target", F.least(F.col("source_size") * most, F.col("weight") * level))


def mix_sources(docs: DataFrame, size: Column, order_by: Sequence[str], source_col: str = "source",
                seed: int = 0, **targets) -> DataFrame:
    """One row per input row: `row` (the input row), `size`, `source_size`, `target` and `copies`.

    `order_by` names the columns that settle the order of documents of one
    size. No document gets more copies than the smallest whole number not
    below its expected number; a missing source is a source of its own. Rows
    equal in source, size and `order_by` may swap copies; otherwise the result
    depends on the rows and the seed alone.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), size.alias("size"),
                       F.xxhash64(*order_by, F.lit(seed)).alias("tie"))
    rows = rows.withColumn("missing", F.col("source").isNull())
    placed = dense_index(rows, ["missing", "source", "size", "tie"], "place")
    each = source_targets(placed.select("source", "size"), **targets)
    starts = placed.groupBy("source").agg(F.min("place").alias("start"), F.max("place").alias("last"))
    each = each.join(starts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(_STEPS)) / F.lit(float(_STEPS))
    each = each.select(F.col("source").alias("of"), "source_size", "target", "start", "last", rate.alias("rate"),
                       offset.alias("offset")).checkpoint()
    same = F.col("source").eqNullSafe(F.col("of"))
    if fits_broadcast(each, MOST_BROADCAST):
        each = F.broadcast(each)
    else:
        block = lambda place: F.floor(F.col(place) / BLOCK)
        each = each.withColumn("block", F.explode(F.sequence(block("start"), block("last"))))
        same &= block("place") == F.col("block")
    upto = lambda n: F.floor((F.col("place") - F.col("start") + n) * F.col("rate") + F.col("offset"))
    return placed.join(each, same).select(
        "row", "size", "source_size", "target", F.least(upto(1) - upto(0), F.ceil("rate")).cast("long").alias("copies"))


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Size, source size, source target and words taken, per document."""
    sizes = read_documents(spark, folder).select("doc_id", "source", word_count().alias("words"))
    return mix_sources(sizes, F.col("words"), ["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
