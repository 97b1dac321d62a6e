"""Reading the documents table and the small helpers the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands in for a missing document id wherever ids are compared: such rows come last.
LAST_ID = (1 << 63) - 1


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def text_bytes(text: str = "text") -> Column:
    """The text as UTF-8 bytes; a missing text counts as empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def order_id(doc_id: str = "doc_id") -> Column:
    """The document id with missing ids last, safe as a join key."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID))
