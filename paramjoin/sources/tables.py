"""Declared schemas of the workload tables and a reader that applies them.

A declared column that a file lacks is an error when the table is read; Spark
alone would read it as nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D = T.DoubleType()
_ARR_D = T.ArrayType(T.DoubleType())
_ARR_I = T.ArrayType(T.IntegerType())
_MAT = T.ArrayType(T.ArrayType(T.DoubleType()))

SCHEMAS: dict[str, T.StructType] = {
    # labelled points as raw text lines 'id|f1,...,fd|y'
    "lr_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    # typed labelled points with the segment key that selects models
    "lr_points": T.StructType([
        T.StructField("sample_id", T.LongType()),
        T.StructField("segment", T.StringType()),
        T.StructField("x", _ARR_D),
        T.StructField("y", _D),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]),
    # regression models, one weight vector per row
    "lr_params": T.StructType([
        T.StructField("model_id", T.LongType()),
        T.StructField("segment", T.StringType()),
        T.StructField("theta", _ARR_D),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    # changes to regression models; a null field is unchanged
    "lr_updates": T.StructType([
        T.StructField("model_id", T.LongType()),
        T.StructField("segment", T.StringType()),
        T.StructField("theta", _ARR_D),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    # mixture points; 0.0 or null elements mark missing coordinates
    "gmm_points": T.StructType([
        T.StructField("point_id", T.LongType()),
        T.StructField("membership", T.IntegerType()),
        T.StructField("data", _ARR_D),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]),
    "gmm_params": T.StructType([
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("mix_prob", _D),
        T.StructField("mean", _ARR_D),
        T.StructField("cov", _MAT),
    ]),
    "gmm_updates": T.StructType([
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("mix_prob", _D),
        T.StructField("mean", _ARR_D),
        T.StructField("cov", _MAT),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    # words of one document inside one word block
    "lda_blocks": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("word_block_id", T.IntegerType()),
        T.StructField("words", _ARR_I),
        T.StructField("counts", _ARR_I),
    ]),
    "lda_docs": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("doc_probs", _ARR_D),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    # topic-word model, one row per (word block, topic)
    "lda_topic_rows": T.StructType([
        T.StructField("word_block_id", T.IntegerType()),
        T.StructField("topic_id", T.IntegerType()),
        T.StructField("probs", _ARR_D),
    ]),
    "documents": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]),
    # one text corpus as exported twice
    **{name: T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])
       for name in ("corpus_before", "corpus_after")},
    "embeddings": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    path = table_path(base_dir, name)
    found = spark.read.parquet(path)
    if name not in SCHEMAS:
        return found
    missing = set(SCHEMAS[name].names) - set(found.columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)
