"""Stream jobs: ingest of labelled-point text lines, running gradient totals,
mixture scoring of arriving points, topic assignment of arriving document
blocks, and merging of model changes.

Each function takes the input path(s) and an output folder that holds the
result tables and the stream checkpoint, runs until it has caught up with
the input (see :mod:`paramjoin.streaming.runner`), and returns the result
table as it stands. Calling it again with the same output folder after more
input has arrived (or after a stop) continues where the last run ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paramjoin.plans import gmm, lda, linreg
from paramjoin.session import job_dir
from paramjoin.sources.tables import read_table, table_path
from paramjoin.sources.text_points import DEFAULT_FEATURES, parse_lines
from paramjoin.streaming.runner import (batch_folder_sink, read_batch_folders, read_newest_batch,
                                        read_stream, rocksdb_state, run_until_caught_up)

POINTS_SCHEMA = "file_name string, line_no bigint, id bigint, x array<double>, y double"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, value string, reason string"
TOTALS_SCHEMA = "model_id bigint, n_points bigint, gradient array<double>"
SCORES_SCHEMA = "point_id bigint, cluster_id int, resp double"
TOKENS_SCHEMA = "doc_id bigint, word_id int, token int, topic_id int"


def _paths(out_dir: str, *names: str) -> list[str]:
    return [f"{out_dir.rstrip('/')}/{n}" for n in names]


# --------------------------------------------------------------------------- text lines

def lines_stream_ingest(spark: SparkSession, lines_path: str, out_dir: str,
                        d: int = DEFAULT_FEATURES, files_per_batch: int | None = None
                        ) -> DataFrame:
    """Validate arriving lines; append parsed points and quarantined lines.

    Each micro-batch is parsed once (persisted for its two writes); both
    outputs go to the batch's own folder, so a replayed batch replaces its
    own output and no line is lost or written twice.
    """
    points_path, quarantine_path, ckpt = _paths(out_dir, "points", "quarantine", "_checkpoint")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch, d).persist()
        try:
            parsed.where(F.col("reason").isNull()).select("file_name", "line_no", "id", "x", "y") \
                  .write.mode("overwrite").parquet(f"{points_path}/batch_id={batch_id}")
            parsed.where(F.col("reason").isNotNull()) \
                  .select("file_name", "line_no", "value", "reason") \
                  .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    stream = read_stream(spark, lines_path, "lr_lines", files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(write), ckpt)
    return read_batch_folders(spark, points_path, POINTS_SCHEMA)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine written by :func:`lines_stream_ingest` into ``out_dir``."""
    return read_batch_folders(spark, _paths(out_dir, "quarantine")[0], QUARANTINE_SCHEMA)


# --------------------------------------------------------------------------- regression

def stream_gradient_sum(spark: SparkSession, points_path: str, params: DataFrame, out_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Running per-model n_points and gradient over every arriving point.

    The pairs come from a stream-static join with the model table, which is
    broadcast if it is small; the per-model sums are a streaming aggregate
    whose state holds one row per model, so it does not grow with the data.
    Every arriving row counts, repeats and late rows included.
    """
    totals_path, ckpt = _paths(out_dir, "totals", "_checkpoint")
    stream = read_stream(spark, points_path, "lr_points", files_per_batch)
    pairs, width = linreg.segment_pairs_and_width(stream, params)
    totals = linreg.per_model_totals(pairs, width).select("model_id", "n_points", "gradient")

    sink = batch_folder_sink(totals_path, lambda batch: batch)
    run_until_caught_up(totals.writeStream.outputMode("complete").foreachBatch(sink), ckpt)
    newest = read_newest_batch(spark, totals_path)
    return spark.createDataFrame([], TOTALS_SCHEMA) if newest is None else newest


# --------------------------------------------------------------------------- mixture

def points_stream_score(spark: SparkSession, points_path: str, params: DataFrame, out_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Posterior component probabilities of every new point, appended per batch.

    A point delivered again is dropped by streaming de-duplication on
    point_id (state in RocksDB, one small entry per point id, spread over
    the shuffle partitions). The models are broadcast once per run.
    """
    scores_path, ckpt = _paths(out_dir, "scores", "_checkpoint")
    blocks = gmm.model_blocks(params)
    stream = read_stream(spark, points_path, "gmm_points", files_per_batch) \
        .dropDuplicates(["point_id"])
    sink = batch_folder_sink(scores_path,
                             lambda b: gmm.posteriors(gmm.with_scores(gmm.observed_points(b), blocks)))
    with rocksdb_state(spark):
        run_until_caught_up(stream.writeStream.foreachBatch(sink), ckpt)
    return read_batch_folders(spark, scores_path, SCORES_SCHEMA)


def param_stream_merge(spark: SparkSession, updates_path: str, params: DataFrame, out_dir: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Merge arriving changes of mixture parameters into the model table."""
    start = params.select("cluster_id", "mix_prob", "mean", "cov")
    return merge_changes(spark, updates_path, "gmm_updates", start, ["mix_prob", "mean", "cov"], out_dir,
                         files_per_batch)


# --------------------------------------------------------------------------- model tables

def weights_stream_merge(spark: SparkSession, updates_path: str, params: DataFrame, out_dir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Merge arriving changes of regression models into the model table, so
    that trained weights can be published while scoring runs."""
    start = params.select("model_id", "segment", "theta", "created_at")
    return merge_changes(spark, updates_path, "lr_updates", start, ["segment", "theta"], out_dir, files_per_batch)


def merge_changes(spark: SparkSession, updates_path: str, table: str, start: DataFrame, fields: list[str],
                  out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge a stream of changes, laid out as ``table``, into the model table ``start``.

    The first column of ``start`` is the key. Per key and field the streaming
    aggregate keeps the non-null value of the change with the latest
    ``updated_at`` (``max_by``), so arrival order and repeated deliveries do
    not matter. Its state is one row per model. Every batch writes the whole
    model table, the starting one overlaid with the merged changes, to a
    folder of its own, so a complete table can be read at any time.
    """
    model_path, ckpt = _paths(out_dir, "model", "_checkpoint")
    stream = read_stream(spark, updates_path, table, files_per_batch)
    key = start.columns[0]

    def latest(field: str):
        return F.max_by(F.col(field), F.when(F.col(field).isNotNull(), F.col("updated_at"))).alias(field)

    merged = stream.groupBy(key).agg(*map(latest, fields), F.max("updated_at").alias("updated_at"))
    sink = batch_folder_sink(model_path, lambda changes: overlay(start, changes, fields))
    run_until_caught_up(merged.writeStream.outputMode("complete").foreachBatch(sink), ckpt)
    newest = read_newest_batch(spark, model_path)
    return overlay(start, spark.createDataFrame([], merged.schema), fields) if newest is None else newest


def overlay(start: DataFrame, changes: DataFrame, fields: list[str]) -> DataFrame:
    """Model table with merged changes on top, field by field; its other columns stay."""
    key = start.columns[0]
    old = start.withColumnsRenamed({f: f"__{f}" for f in fields})
    return old.join(changes, key, "full_outer").select(
        *(F.coalesce(f, f"__{f}").alias(f) if f in fields else F.col(f) for f in start.columns), "updated_at")


# --------------------------------------------------------------------------- topics

def blocks_stream_assign(spark: SparkSession, blocks_path: str, docs: DataFrame,
                         topic_rows: DataFrame, out_dir: str, seed: int = 5,
                         files_per_batch: int | None = None) -> DataFrame:
    """Topic of every token of arriving document blocks, appended per batch.

    Documents and the topic model are fixed: their usable rows and per-word
    topic vectors are prepared once per run. A block delivered again is
    dropped by streaming de-duplication on (doc_id, word_block_id). Draws are
    keyed by (seed, doc, word, token), so the result does not depend on how
    the input was cut into batches.
    """
    tokens_path, ckpt = _paths(out_dir, "tokens", "_checkpoint")
    usable = lda.usable_docs(docs).persist()
    vectors = lda.word_topic_vectors(topic_rows).persist()
    stream = read_stream(spark, blocks_path, "lda_blocks", files_per_batch) \
        .dropDuplicates(["doc_id", "word_block_id"])

    def build(batch: DataFrame) -> DataFrame:
        weights = lda.weights_for_counts(lda.word_counts(batch.repartition("doc_id")), usable, vectors)
        return lda.assign_tokens(weights, seed)

    try:
        with rocksdb_state(spark):
            run_until_caught_up(stream.writeStream.foreachBatch(batch_folder_sink(tokens_path, build)),
                                ckpt)
    finally:
        usable.unpersist()
        vectors.unpersist()
    return read_batch_folders(spark, tokens_path, TOKENS_SCHEMA)


# --------------------------------------------------------------------------- jobs on table folders

def lines_stream_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    return lines_stream_ingest(spark, table_path(base, "lr_lines"),
                               job_dir(spark, "lr_lines_stream_ingest"))


def stream_gradient_sum_job(spark: SparkSession, base: str) -> DataFrame:
    return stream_gradient_sum(spark, table_path(base, "lr_points"),
                               read_table(spark, base, "lr_params"),
                               job_dir(spark, "lr_stream_gradient_sum"))


def points_stream_score_job(spark: SparkSession, base: str) -> DataFrame:
    return points_stream_score(spark, table_path(base, "gmm_points"),
                               read_table(spark, base, "gmm_params"),
                               job_dir(spark, "gmm_points_stream_score"))


def param_stream_merge_job(spark: SparkSession, base: str) -> DataFrame:
    return param_stream_merge(spark, table_path(base, "gmm_updates"),
                              read_table(spark, base, "gmm_params"),
                              job_dir(spark, "gmm_param_stream_merge"))


def weights_stream_merge_job(spark: SparkSession, base: str) -> DataFrame:
    return weights_stream_merge(spark, table_path(base, "lr_updates"),
                                read_table(spark, base, "lr_params"),
                                job_dir(spark, "lr_param_stream_merge"))


def blocks_stream_assign_job(spark: SparkSession, base: str) -> DataFrame:
    return blocks_stream_assign(spark, table_path(base, "lda_blocks"),
                                read_table(spark, base, "lda_docs"),
                                read_table(spark, base, "lda_topic_rows"),
                                job_dir(spark, "lda_blocks_stream_assign"))


# --------------------------------------------------------------------------- equivalent SQL (DuckDB)

WEIGHTS_STREAM_MERGE_SQL = """
WITH c AS (SELECT model_id, arg_max(segment, updated_at) AS segment, arg_max(theta, updated_at) AS theta,
                  max(updated_at) AS updated_at FROM lr_updates GROUP BY model_id)
SELECT model_id, coalesce(c.segment, p.segment) AS segment, coalesce(c.theta, p.theta) AS theta,
       p.created_at, c.updated_at
FROM lr_params p FULL JOIN c USING (model_id)
"""
