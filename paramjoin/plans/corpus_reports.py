"""Reports on raw document tables: lines that documents share, and what changed between two exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paramjoin.plans.text import TOKEN_PATTERN
from paramjoin.session import stored
from paramjoin.sources.tables import read_table


def shared_lines(documents: DataFrame) -> DataFrame:
    """(line, n_documents, n_lines, first_doc_id) of every line that several documents contain.

    Lines count without the spaces, tabs and carriage returns around them.
    """
    lines = documents.select("doc_id", F.explode(F.split("text", "\n")).alias("line")) \
        .select("doc_id", F.btrim("line", F.lit(" \t\r")).alias("line")).where("line != ''")
    return lines.groupBy("line", "doc_id").agg(F.count("*").alias("n")).groupBy("line").agg(
        F.count("*").alias("n_documents"), F.sum("n").alias("n_lines"), F.min("doc_id").alias("first_doc_id")).where("n_documents > 1")


def text_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(doc_id, status, fingerprint_before, fingerprint_after, likeness) of documents added, removed or changed.

    Fingerprints are compared first, so only changed texts are read again and
    shuffled. ``likeness`` is the share of distinct tokens that both texts have.
    """
    prints = [stored(texts.select("doc_id", F.sha2("text", 256).alias(f"fingerprint_{name}"), F.lit(True).alias(name)).distinct(), f"fingerprints_{name}")
              for name, texts in (("before", before), ("after", after))]
    differ = F.col("before").isNull() | F.col("after").isNull() | ~F.col("fingerprint_before").eqNullSafe(F.col("fingerprint_after"))
    changed = stored(prints[0].join(prints[1], "doc_id", "full_outer").where(differ))
    tokens = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0), F.lower))
    both = changed.where("fingerprint_before is not null and fingerprint_after is not null").select("doc_id")
    old, new = (texts.join(both, "doc_id", "left_semi").select("doc_id", tokens.alias(name)).dropDuplicates(["doc_id"])
                for name, texts in (("old", before), ("new", after)))
    either = F.size(F.array_union("old", "new"))
    alike = F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect("old", "new")) / either)
    status = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return changed.join(old.join(new, "doc_id").select("doc_id", alike.alias("likeness")), "doc_id", "left").select(
        "doc_id", status.alias("status"), "fingerprint_before", "fingerprint_after", "likeness")


def shared_lines_job(spark: SparkSession, base: str) -> DataFrame:
    return shared_lines(read_table(spark, base, "documents"))


def text_changes_job(spark: SparkSession, base: str) -> DataFrame:
    return text_changes(read_table(spark, base, "corpus_before"), read_table(spark, base, "corpus_after"))


# --------------------------------------------------------------------------- equivalent SQL (DuckDB)

SHARED_LINES_SQL = r"""
WITH l AS (SELECT doc_id, trim(unnest(string_split(text, chr(10))), ' ' || chr(9) || chr(13)) AS line FROM documents WHERE text IS NOT NULL)
SELECT line, count(DISTINCT doc_id) AS n_documents, count(*) AS n_lines, min(doc_id) AS first_doc_id
FROM l WHERE line <> '' GROUP BY line HAVING count(DISTINCT doc_id) > 1
"""

TEXT_CHANGES_SQL = r"""
WITH b AS (SELECT doc_id, any_value(text) AS text FROM corpus_before GROUP BY doc_id),
a AS (SELECT doc_id, any_value(text) AS text FROM corpus_after GROUP BY doc_id),
j AS (SELECT coalesce(b.doc_id, a.doc_id) AS doc_id, b.doc_id AS old, a.doc_id AS new, b.text AS t, a.text AS u,
             list_distinct(regexp_extract_all(lower(b.text), '[\p{L}\p{Nd}]+')) AS x,
             list_distinct(regexp_extract_all(lower(a.text), '[\p{L}\p{Nd}]+')) AS y
      FROM b FULL JOIN a ON a.doc_id = b.doc_id)
SELECT doc_id, CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS status,
       sha256(t) AS fingerprint_before, sha256(u) AS fingerprint_after,
       CASE WHEN t IS NOT NULL AND u IS NOT NULL THEN CASE WHEN len(x) + len(y) = 0 THEN 1
            ELSE len(list_intersect(x, y)) / len(list_distinct(x || y)) END END::DOUBLE AS likeness
FROM j WHERE old IS NULL OR new IS NULL OR t IS DISTINCT FROM u
"""
