"""Topic jobs whose results are draws or tables without plain SQL, for few and for many topics."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paramjoin.functions.arrays import format_vector
from paramjoin.plans import gmm, lda
from paramjoin.sources.tables import read_table
from tests.conftest import table_dir

WEIGHTS = "doc_id bigint, word_id int, count bigint, weights array<double>"


@pytest.mark.parametrize("topics", [4, 1250])
def test_token_topics_follow_their_weights(spark, topics):
    weights = np.zeros(topics)
    weights[[0, 2, topics - 1]] = 1, 3, 4
    rows = [(1, 7, 40_000, weights.tolist()), (2, 7, 3, [0.0] * topics), (3, 7, 2, None), (4, 7, 1, [0.0, 5.0, *[0.0] * (topics - 2)])]
    got = lda.assign_tokens(spark.createDataFrame(rows, WEIGHTS), topics=topics).collect()
    tokens = Counter(r.topic_id for r in got if r.doc_id == 1)
    assert sum(tokens.values()) == 40_000 and set(tokens) == {0, 2, topics - 1}
    for topic, n in tokens.items():
        p = weights[topic] / 8
        assert abs(n - 40_000 * p) < 5 * np.sqrt(40_000 * p * (1 - p))
    assert [r.topic_id for r in got if r.doc_id in (2, 3)] == [None] * 5 and [r.topic_id for r in got if r.doc_id == 4] == [1]


def test_search_counts_running_sums():
    pick = np.random.default_rng(1)
    for topics in (1, 2, 3, 17):
        cum = np.cumsum(pick.integers(0, 3, (9, topics)), axis=1).astype(float)
        row, target = pick.integers(0, 9, 500), pick.integers(0, 2 * topics + 2, 500).astype(float)
        assert (lda._first_above(cum, row, target) == (cum[row] <= target[:, None]).sum(axis=1)).all()


@pytest.mark.parametrize("topics", [3, 1250])
def test_document_step_draws_from_its_posterior(spark, topics):
    n = 400
    tokens = spark.range(n * 10).select((F.col("id") % n).alias("doc_id"), F.lit(5).alias("word_id"),
                                        F.when(F.col("id") < n * 8, 1).otherwise(topics - 1).alias("topic_id"))
    tokens = tokens.unionAll(spark.createDataFrame([(0, 5, None)], "doc_id bigint, word_id int, topic_id int"))
    counts = lda.topic_counts_per_doc(tokens, topics).collect()
    want = np.zeros(topics)
    want[1], want[topics - 1] = 8, 2
    assert len(counts) == n and all(r.n_tokens == 10 and r.counts == want.tolist() for r in counts)
    drawn = np.array([r.doc_probs for r in lda.doc_step(tokens, topics=topics).collect()])
    assert drawn.shape == (n, topics) and np.allclose(drawn.sum(axis=1), 1) and (drawn >= 0).all()
    mean = (want + 1) / (10 + topics)
    assert (np.abs(drawn.mean(axis=0) - mean) < 6 * np.sqrt(mean * (1 - mean) / (11 + topics) / n)).all()
    starts = np.array([r.doc_probs for r in lda.init_doc_topics(tokens, topics=topics).collect()])
    assert starts.shape == (n, topics) and np.allclose(starts.sum(axis=1), 1)
    assert (np.abs(starts.mean(axis=0) - 1 / topics) < 6 / topics / np.sqrt(n)).all()


def test_word_step_draws_whole_topics_and_splits_them(spark):
    model = spark.createDataFrame([(b, t, [0.0] * 50) for b in range(4) for t in range(3)], "word_block_id int, topic_id int, probs array<double>")
    tokens = spark.range(60_000).select(F.lit(1).alias("doc_id"), (F.col("id") % 2 * 60).cast("int").alias("word_id"), F.lit(1).alias("topic_id"))
    rows = lda.word_posterior(tokens, model, wbs=50).collect()
    assert len(rows) == 12 and all(len(r.probs) == 50 for r in rows)
    for topic in range(3):
        whole = np.concatenate([r.probs for r in sorted(rows, key=lambda r: r.word_block_id) if r.topic_id == topic])
        assert np.isclose(whole.sum(), 1) and (whole > 0).all()
        if topic == 1:
            assert np.allclose(whole[[0, 60]], 30_001 / 60_200, atol=0.011) and np.delete(whole, [0, 60]).max() < 0.001


def test_histograms_count_the_assigned_tokens(spark, data_root):
    base = table_dir(data_root, "odd")
    assigned = lda.two_part_assign(*(read_table(spark, base, t) for t in ("lda_blocks", "lda_docs", "lda_topic_rows")))
    want = Counter((r.doc_id, r.word_id // 100, r.topic_id) for r in assigned.collect() if r.topic_id is not None)
    assert {(r.doc_id, r.word_block_id, r.topic_id): r.n for r in lda.topic_histogram(assigned).collect()} == want


def test_one_topic_per_document_follows_its_probabilities(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "array(0.5D, 0D, 0.25D, 0.25D) doc_probs", "timestamp_ntz'2026-03-01' updated_at")
    drawn = Counter(r.topic_id for r in lda.categorical_draw(docs).collect())
    assert set(drawn) == {0, 2, 3} and abs(drawn[0] - 10_000) < 5 * np.sqrt(5000) and abs(drawn[2] - 5000) < 5 * np.sqrt(3750)


def test_prepared_models_and_vectors_as_text(spark, data_root):
    params = read_table(spark, table_dir(data_root, "odd"), "gmm_params")
    for r in gmm.prepare_models(params).collect():
        assert np.allclose(np.array(r.inv_cov) @ np.array(r["cov"]), np.eye(6)) and np.isclose(r.determinant, np.linalg.det(r["cov"]))
    vector = [0.1, -3.0, 1e-12, 12345678.9]
    text = spark.createDataFrame([(vector,)], "v array<double>").select(format_vector("v")).first()[0]
    assert text[0] + text[-1] == "[]" and [float(v) for v in text[1:-1].split(", ")] == vector


def test_many_words_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(lda, "WORDS_PER_TASK", 100)
    blocks = spark.range(200).select((F.col("id") % 100).alias("doc_id"), F.lit(0).alias("word_block_id"),
                                     F.sequence(F.lit(0), F.lit(19)).alias("words"), F.array_repeat(F.lit(2), 20).alias("counts"))
    counts = lda.doc_word_counts(blocks)
    docs = spark.range(100).select(F.col("id").alias("doc_id"))
    assert counts.join(docs.hint("merge"), "doc_id").rdd.getNumPartitions() == 40
    assert counts.count() == 2000 and counts.agg(F.sum("count")).first()[0] == 4000


def test_splits_of_small_and_large_counts_follow_the_weights(spark):
    rows = [(i, 7, n, [1.0, 0.0, 3.0, 0.0]) for i, n in enumerate([1, 3, 16, 17, 40] * 400)] + [(-1, 7, 5, [0.0] * 4), (-2, 7, 5, None)]
    draw = lda._split_batches(5, 4)
    got = spark.createDataFrame(rows, WEIGHTS).mapInArrow(draw, "doc_id bigint, word_id int, topic_id int, n bigint").collect()
    for size in (1, 3, 16, 17, 40):
        own = {i for i, _, n, _ in rows if n == size}
        per_topic = Counter()
        for r in got:
            if r.doc_id in own:
                per_topic[r.topic_id] += r.n
        assert set(per_topic) == {0, 2} and sum(per_topic.values()) == 400 * size
        assert abs(per_topic[0] - 100 * size) < 5 * np.sqrt(75 * size)
    assert min(r.doc_id for r in got) == 0 and len({(r.doc_id, r.topic_id) for r in got}) == len(got)
