"""Models of raw texts against dense calculations on small and test tables."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from paramjoin.plans import text_regression
from paramjoin.session import stored

DOCS = "doc_id bigint, text string"


def words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]


@pytest.mark.parametrize("steps", [1, 4])
def test_word_weights_match_dense_descent(spark, steps):
    texts = ["The river, the stone", "stone STONE light", "", None, "light and river 7", "and", "unlabelled river words", "!?"]
    targets = {0: 1.0, 1: 0.0, 2: 1.0, 3: 1.0, 4: 1.0, 5: 0.0, 7: 1.0, 99: 1.0}
    got = text_regression.fit_words(text_regression.word_features(
        spark.createDataFrame(list(enumerate(texts)), DOCS), spark.createDataFrame(list(targets.items()), "doc_id bigint, y double")), steps)
    bags = {i: Counter(words(t)) for i, t in enumerate(texts) if i in targets and words(t)}
    vocabulary = sorted(set().union(*bags.values()))
    x = np.array([[b[w] for w in vocabulary] for b in bags.values()], float)
    x /= np.sqrt((x ** 2).sum(axis=1, keepdims=True))
    y, w = np.array([targets[i] for i in bags]), np.zeros(len(vocabulary))
    for _ in range(steps):
        w -= 0.1 / len(x) * (x @ w - y) @ x
    rows = sorted(got.collect())
    assert [r.token for r in rows] == vocabulary and [r.n_documents for r in rows] == (x > 0).sum(axis=0).tolist()
    assert [r.weight for r in rows] == pytest.approx(w.tolist(), rel=1e-12)


def test_steps_leave_the_features_in_place(spark, monkeypatch):
    plans = []

    def seen(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString().splitlines())
        return stored(df)

    monkeypatch.setattr(text_regression, "stored", seen)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        text_regression.fit_words(text_regression.word_features(
            spark.createDataFrame([(1, "a text"), (2, "text b")], DOCS), spark.createDataFrame([(1, 1.0), (2, 0.0)], "doc_id bigint, y double")), 2)
    finally:
        spark.conf.set(setting, usual)
    # Kept tables that the step itself reads are filtered; those that others were made from are not.
    scans = [i for i, line in enumerate(plans[-1]) if "InMemoryTableScan" in line and "isnotnull" in line]
    assert len(scans) == 2
    for i in scans:
        assert "Join" in next(line for line in reversed(plans[-1][:i]) if re.search("Join|Exchange", line))


def test_no_labelled_words(spark):
    none = text_regression.word_features(spark.createDataFrame([(1, "a text")], DOCS), spark.createDataFrame([], "doc_id bigint, y double"))
    assert text_regression.fit_words(none, 2).count() == 0


def made_up_texts(n):
    """Texts from three vocabularies that share one word."""
    pick = np.random.default_rng(4)
    kinds = ["abcdefgh", "ijklmnop", "qrstuvwx"]
    return [(i, " ".join([*pick.choice(list(kinds[i % 3]), 40), "it"]), i % 3) for i in range(n)]
