"""Stream jobs fed in two runs (stop, more files arrive, restart on the same
checkpoint) give the same final tables as the batch jobs over all rows.
Rows of the second part are delivered again in it where repeats are legal,
to check that redelivery adds nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paramjoin.plans import gmm, lda, linreg, text_lines
from paramjoin.sources.tables import read_table
from paramjoin.streaming import jobs
from paramjoin.streaming.runner import ROCKSDB, STATE_PROVIDER
from tests.conftest import duck, same_rows, table_dir

FOLDERS = ["sf0.001", "odd"]


def _split(spark, base, table, key, redeliver):
    """Folder for the stream plus a function that lands the second part.

    Part one holds rows whose key hashes even; part two the rest, plus (if
    ``redeliver``) a copy of part one again, as a repeated delivery.
    """
    src = tempfile.mkdtemp(prefix=f"stream-{table}-")
    df = read_table(spark, base, table)
    even = (F.xxhash64(key) % 2) == 0
    df.where(even).repartition(3).write.mode("append").parquet(src)

    def land_rest():
        rest = df.where(~even)
        if redeliver:
            rest = rest.unionByName(df.where(even))
        rest.repartition(3).write.mode("append").parquet(src)
    return src, land_rest


def _twice(run, land_rest):
    out = tempfile.mkdtemp(prefix="stream-out-")
    run(out)
    land_rest()
    return run(out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_lines_stream_ingest(spark, data_root, folder):
    base = table_dir(data_root, folder)
    src, rest = _split(spark, base, "lr_lines", "line_no", redeliver=False)
    got = _twice(lambda out: jobs.lines_stream_ingest(spark, src, out, files_per_batch=2), rest)
    exp = text_lines.ingest_job(spark, base).toPandas()
    ok, why = same_rows(got, exp)
    assert ok, why


@pytest.mark.parametrize("most_bytes", [linreg.MAX_BROADCAST_BYTES, 0])
@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_gradient_sum(spark, data_root, monkeypatch, folder, most_bytes):
    monkeypatch.setattr(linreg, "MAX_BROADCAST_BYTES", most_bytes)  # 0: no model table counts as small
    base = table_dir(data_root, folder)
    params = read_table(spark, base, "lr_params")
    src, rest = _split(spark, base, "lr_points", "sample_id", redeliver=False)
    got = _twice(lambda out: jobs.stream_gradient_sum(spark, src, params, out,
                                                      files_per_batch=2), rest)
    exp = (linreg.batch_gradient(read_table(spark, base, "lr_points"), params)
           .select("model_id", "n_points", "gradient").toPandas())
    ok, why = same_rows(got, exp)
    assert ok, why


@pytest.mark.parametrize("folder", FOLDERS)
def test_points_stream_score(spark, data_root, folder):
    base = table_dir(data_root, folder)
    params = read_table(spark, base, "gmm_params")
    src, rest = _split(spark, base, "gmm_points", "point_id", redeliver=True)
    provider = spark.conf.get(STATE_PROVIDER)
    got = _twice(lambda out: jobs.points_stream_score(spark, src, params, out,
                                                      files_per_batch=2), rest)
    assert spark.conf.get(STATE_PROVIDER) == provider != ROCKSDB
    exp = gmm.responsibilities(read_table(spark, base, "gmm_points"), params).toPandas()
    ok, why = same_rows(got, exp)
    assert ok, why
    sums = got.groupBy("point_id").agg(F.sum("resp").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_param_stream_merge(spark, data_root, folder):
    base = table_dir(data_root, folder)
    params = read_table(spark, base, "gmm_params")
    src, rest = _split(spark, base, "gmm_updates", "updated_at", redeliver=True)
    got = _twice(lambda out: jobs.param_stream_merge(spark, src, params, out,
                                                     files_per_batch=1), rest)
    exp = gmm.model_refresh_job(spark, base).toPandas()
    ok, why = same_rows(got.select(*exp.columns), exp)
    assert ok, why


@pytest.mark.parametrize("folder", FOLDERS)
def test_weights_stream_merge(spark, data_root, folder):
    base = table_dir(data_root, folder)
    params = read_table(spark, base, "lr_params")
    src, rest = _split(spark, base, "lr_updates", "updated_at", redeliver=True)
    got = _twice(lambda out: jobs.weights_stream_merge(spark, src, params, out,
                                                       files_per_batch=1), rest)
    ok, why = same_rows(got, duck(base).execute(jobs.WEIGHTS_STREAM_MERGE_SQL).fetchdf())
    assert ok, why


@pytest.mark.parametrize("folder", FOLDERS)
def test_blocks_stream_assign(spark, data_root, folder):
    base = table_dir(data_root, folder)
    docs, rows = read_table(spark, base, "lda_docs"), read_table(spark, base, "lda_topic_rows")
    src, rest = _split(spark, base, "lda_blocks", "doc_id", redeliver=True)
    got = _twice(lambda out: jobs.blocks_stream_assign(spark, src, docs, rows, out,
                                                       files_per_batch=2), rest)
    exp = lda.two_part_assign(read_table(spark, base, "lda_blocks"), docs, rows).toPandas()
    ok, why = same_rows(got, exp)
    assert ok, why


def test_no_input_files_gives_empty_tables(spark):
    src = tempfile.mkdtemp(prefix="stream-empty-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    assert jobs.lines_stream_ingest(spark, src, os.path.join(out, "a")).count() == 0
