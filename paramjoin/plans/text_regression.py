"""Linear regression on the words of texts, at the full width of their vocabulary.

A point has one feature per distinct word: its count over the root of the
point's summed squared counts. No dense vector is ever made. Weights are a table
keyed by word, joined to the words that a point really has, so no task or driver
needs memory in proportion to the vocabulary. Very common words are combined
before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paramjoin.plans.linreg import DEFAULT_STEPS, LEARNING_RATE
from paramjoin.plans.text import bag_of_words
from paramjoin.session import job_dir, stored
from paramjoin.sources.tables import read_table


def word_features(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """(doc_id, word_id, token, x, y) of every document with a target and at least one word.

    ``targets`` holds (doc_id, y).
    """
    words = bag_of_words(documents.join(targets.select("doc_id"), "doc_id", "left_semi"))
    length = F.sqrt(F.sum(F.col("count") * F.col("count")).over(Window.partitionBy("doc_id")))
    return words.join(targets, "doc_id").select("doc_id", "word_id", "token", (F.col("count") / length).alias("x"), "y")


def fit_words(features: DataFrame, steps: int = DEFAULT_STEPS, rate: float = LEARNING_RATE) -> DataFrame:
    """(token, weight, n_documents) after full-batch gradient steps on the mean squared error, from zero weights.

    ``features`` comes from :func:`word_features`. Each step is two aggregates:
    residuals per document, then gradients per word. The features are dealt out
    twice before the first step, by document and by word, so that each aggregate
    finds them in place and only sums and weights travel from step to step.
    """
    tasks = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    features = features.repartition(tasks, "doc_id").persist()
    cells = features.select("doc_id", "word_id", "x")
    by_word = cells.repartition(tasks, "word_id").persist()
    # Spark knows how rows are dealt out only once they are there.
    by_word.count()
    n = cells.select("doc_id").distinct().count()
    words = stored(features.groupBy("word_id", "token").agg(
        F.count("*").alias("n_documents"), F.sum(F.col("y") * F.col("x")).alias("xy")))
    weights = words.select("word_id", F.lit(0.0).alias("weight"))
    for step in range(steps):
        gradient = words.select("word_id", (-F.col("xy")).alias("gradient"))
        if step > 0:
            fitted = by_word.join(weights, "word_id").groupBy("doc_id").agg(F.sum(F.col("weight") * F.col("x")).alias("fitted"))
            sums = cells.join(fitted, "doc_id").groupBy("word_id").agg(F.sum(F.col("fitted") * F.col("x")).alias("xf"))
            gradient = words.join(sums, "word_id").select("word_id", (F.col("xf") - F.col("xy")).alias("gradient"))
        weights = stored(weights.join(gradient, "word_id").select(
            "word_id", (F.col("weight") - F.lit(rate / max(n, 1)) * F.col("gradient")).alias("weight")))
    by_word.unpersist()
    features.unpersist()
    return words.join(weights, "word_id").select("token", "weight", "n_documents")


def quality_regression_job(spark: SparkSession, base: str) -> DataFrame:
    """Regress the labelled quality of documents on their words; write and return the weights."""
    labels = spark.read.parquet(f"{base.rstrip('/')}/labels.parquet")
    targets = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("y"))
    out = job_dir(spark, "documents_quality_regression")
    fit_words(word_features(read_table(spark, base, "documents"), targets)).write.parquet(out)
    return spark.read.parquet(out)
