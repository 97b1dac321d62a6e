"""Labelled points as text lines 'id|f1,f2,...,fd|y': parse, validate, write, generate.

Line rule: split on '|' into at least 3 fields (later fields are ignored);
field 1, trimmed of ASCII spaces, is digits only; field 2 split on ',' gives
exactly ``d`` tokens; field 3 is one token; every token, trimmed of ASCII
spaces, is a plain ASCII decimal number (optional sign, digits, optional
fraction, optional exponent). Anything else (NaN, Infinity, hex, Unicode
minus, empty tokens, headers, blank lines) fails. Everything is evaluated as
column expressions, so parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paramjoin.functions.random import uniform
from paramjoin.operators.quarantine import first_failure

# plain ASCII decimal number: sign, digits, optional fraction, optional exponent.
# \z, unlike $, does not match before a line ending, so "1.5\r" is no number.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
ID_PATTERN = r"^[0-9]+\z"
DEFAULT_FEATURES = 16


def _is_number(tok: Column) -> Column:
    return F.coalesce(F.trim(tok).rlike(NUMBER_PATTERN), F.lit(False))


def parse_lines(lines: DataFrame, d: int = DEFAULT_FEATURES, value_col: str = "value") -> DataFrame:
    """Add the parsed columns ``id``, ``x``, ``y`` and ``reason`` to each line.

    ``reason`` is NULL for a valid line, else the first failed check:
    'too_few_fields', 'bad_id', 'bad_feature_count', 'bad_feature', 'bad_label'.
    Parsed columns are NULL for invalid lines.
    """
    fields = F.split(F.coalesce(F.col(value_col), F.lit("")), r"\|", -1)
    df = lines.withColumn("__f", fields)
    f1 = F.trim(F.get(F.col("__f"), 0))
    toks = F.split(F.get(F.col("__f"), 1), ",", -1)
    f3 = F.get(F.col("__f"), 2)
    df = df.withColumn("__t", toks)
    id_ok = f1.rlike(ID_PATTERN)
    reason = first_failure([
        ("too_few_fields", F.size("__f") < 3),
        ("bad_id", ~id_ok | f1.try_cast("long").isNull()),
        ("bad_feature_count", F.size("__t") != d),
        ("bad_feature", ~F.forall("__t", _is_number)),
        ("bad_label", ~_is_number(f3)),
    ])
    valid = reason.isNull()
    out = (df.withColumn("reason", reason)
             .withColumn("id", F.when(valid, f1.try_cast("long")))
             .withColumn("x", F.when(valid, F.transform("__t", lambda t: F.trim(t).try_cast("double"))))
             .withColumn("y", F.when(valid, F.trim(f3).try_cast("double")))
             .drop("__f", "__t"))
    return out


def format_number(c) -> Column:
    """Shortest text that reads back as the same double (decimal or exponent form)."""
    c = c if isinstance(c, Column) else F.col(c)
    return c.cast("string")


def points_to_text(id_col: str, x_col: str = "x", y_col: str = "y") -> Column:
    """Column with the text form 'id|x1,...,xd|y' of a typed point."""
    return F.concat_ws("|", F.col(id_col).cast("string"),
                       F.array_join(F.transform(F.col(x_col), format_number), ","),
                       format_number(F.col(y_col)))


def generate_points(spark, n: int, d: int, seed: int) -> DataFrame:
    """Synthetic points id 1..n with d features and a label, uniform in [0, 1).

    Every value is a keyed hash draw of (seed, id, position), so the same
    (seed, n, d) gives the same points on any cluster layout, and ids are
    generated in parallel by ``spark.range``.
    """
    ids = spark.range(1, n + 1)
    x = F.transform(F.sequence(F.lit(0), F.lit(d - 1)),
                    lambda j: uniform(seed, "x", F.col("id"), j))
    y = uniform(seed, "y", F.col("id"))
    return ids.select(F.col("id").cast("long").alias("id"), x.alias("x"), y.alias("y"))
