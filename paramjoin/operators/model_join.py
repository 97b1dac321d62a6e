"""The model-to-data join engine.

``model_join`` pairs every data row with every model row of the same key:
an inner equi-join on 64-bit-or-any keys, many to many, with NULL keys never
matching and unmatched rows on either side dropped. Models are prepared once,
below the join, so an expensive per-model step never runs per pair.

Physical strategies:

``broadcast``
    The model table is shipped to every task (``BroadcastHashJoin``); the data
    side is never shuffled, so a hot key costs nothing extra. The model table
    is measured first and refused above ``max_broadcast_rows`` or MAX_BROADCAST_BYTES.
``shuffle``
    Both sides are hash-partitioned on the key (shuffle hash join). AQE splits
    skewed partitions of the data side.
``auto``
    ``broadcast`` when the model table passes the size check, else ``shuffle``.
``naive``
    Joins the raw models and prepares them after the join, once per pair. It
    gives the same rows and serves as a test oracle for ``prepare``.

Without keys (``data_key`` and ``model_key`` both None) every datum meets
every model. A model table too large to broadcast is dealt into blocks that fit
a task each, and the data rows travel to every block.

``models_by_key`` packs the models of one key into an array so that the join
becomes unique-key and per-datum results need no shuffle at all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 256 << 20
#: Size of a block of models in a join without keys.
BLOCK_BYTES = 32 << 20
STRATEGIES = ("broadcast", "shuffle", "auto", "naive")

_DKEY = "__data_key"
_MKEY = "__model_key"


def bounded_count(df: DataFrame, limit: int) -> int | None:
    """Row count of ``df`` if it is at most ``limit``, else None.

    Reads at most limit + 1 rows, so the check stays cheap on a large table.
    """
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def _value_bytes(value: Column, kind: T.DataType) -> Column:
    """About how many bytes a value takes."""
    if isinstance(kind, T.StructType):
        return sum((_value_bytes(value.getField(f.name), f.dataType) for f in kind), F.lit(0))
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, (T.ArrayType, T.StructType, T.StringType, T.BinaryType)):
        sizes = F.transform(value, lambda v: _value_bytes(v, kind.elementType))
        return F.coalesce(F.aggregate(sizes, F.lit(0), lambda a, b: a + b), F.lit(0))
    if isinstance(kind, T.ArrayType):
        return F.coalesce(F.size(value) * 8, F.lit(0))
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8
    return F.lit(8)


def _row_bytes(df: DataFrame) -> Column:
    return sum((_value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema), F.lit(0)).cast("long")


def fits_broadcast(df: DataFrame, limit: int = DEFAULT_MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether a table has at most ``limit`` rows that together take at most about ``max_bytes``."""
    n, total = df.limit(limit + 1).agg(F.count(F.lit(1)), F.sum(_row_bytes(df))).first()
    return n <= limit and (total or 0) <= max_bytes


def _all_pairs(data: DataFrame, models: DataFrame, condition: Column | None) -> DataFrame:
    """Every data row with every row of a large model table.

    Models are dealt into blocks of about BLOCK_BYTES, data rows into groups,
    and each pair of a block and a group is one key of a shuffle join. There
    are only as many groups as it takes to employ every task.
    """
    blocks = 1 + (models.agg(F.sum(_row_bytes(models))).first()[0] or 0) // BLOCK_BYTES
    groups = max(1, int(data.sparkSession.conf.get("spark.sql.shuffle.partitions")) // blocks)

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        row = F.xxhash64(*(F.col(f"`{c}`") for c in df.columns))
        return df.withColumn(own, F.pmod(row, F.lit(n_own))) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<bigint>")))

    left = dealt(data, "__group", groups, "__block", blocks)
    right = dealt(models, "__model_block", blocks, "__model_group", groups)
    same = (F.col("__block") == F.col("__model_block")) & (F.col("__group") == F.col("__model_group"))
    return left.join(right.hint("shuffle_hash"), same if condition is None else same & condition) \
        .drop("__group", "__block", "__model_block", "__model_group")


def _as_col(k) -> Column:
    return k if isinstance(k, Column) else F.col(k)


def model_join(data: DataFrame, models: DataFrame, *, data_key=None, model_key=None,
               prepare: Callable[[DataFrame], DataFrame] | None = None,
               strategy: str = "auto",
               max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
               condition: Column | None = None,
               broadcastable: bool | None = None) -> DataFrame:
    """Inner join of data rows to model rows on key expressions.

    ``data_key`` / ``model_key``: column names or expressions evaluated on the
    data and on the *unprepared* models. ``prepare``: DataFrame -> DataFrame
    run on the models before the join (after it under ``naive``); it must
    keep the model key's input columns. ``condition``: an extra predicate on
    the joined row (e.g. a length check). ``broadcastable``: the result of a
    size check the caller already made on the model table (skips a recount).
    Column names of the two sides must not overlap.
    """
    strategy = strategy.lower()
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    keyed = data_key is not None or model_key is not None
    if keyed and (data_key is None or model_key is None):
        raise ValueError("give both data_key and model_key, or neither")
    overlap = set(data.columns) & set(models.columns)
    if overlap:
        raise ValueError(f"data and model columns overlap: {sorted(overlap)}")

    if keyed:
        models = models.withColumn(_MKEY, _as_col(model_key))
        data = data.withColumn(_DKEY, _as_col(data_key))
    if prepare is not None and strategy != "naive":
        models = prepare(models)

    small = (fits_broadcast(models, max_broadcast_rows) if broadcastable is None
             else broadcastable)
    if strategy == "broadcast" and not small:
        raise ValueError(
            f"model table exceeds {max_broadcast_rows} rows; use strategy='shuffle'")
    if strategy == "shuffle" and not keyed:
        raise ValueError("strategy 'shuffle' needs keys")
    use_broadcast = strategy == "broadcast" or (strategy in ("auto", "naive") and small)
    right = F.broadcast(models) if use_broadcast else models.hint("shuffle_hash")

    if keyed:
        cond = (F.col(_DKEY) == F.col(_MKEY))
        cond = cond if condition is None else cond & condition
        pairs = data.join(right, cond, "inner").drop(_DKEY, _MKEY)
    elif not small:
        pairs = _all_pairs(data, models, condition)
    else:
        pairs = data.join(right, condition, "inner") if condition is not None \
            else data.crossJoin(right)
    if prepare is not None and strategy == "naive":
        pairs = prepare(pairs)
    return pairs


def models_by_key(models: DataFrame, key: str, fields: Sequence[str],
                  name: str = "models", order_by: str | None = None) -> DataFrame:
    """One row per key with an array of the key's model structs.

    Joining data to this frame on ``key`` is a unique-key join, so every
    datum gets all its models in one row and per-datum combination is a
    row-local fold instead of a shuffle.
    """
    st = F.struct(*[F.col(f) for f in fields])
    agg = F.collect_list(st)
    if order_by is not None:
        agg = F.transform(F.sort_array(F.collect_list(F.struct(F.col(order_by).alias("__o"),
                                                                st.alias("__m")))),
                          lambda s: s["__m"])
    return models.where(F.col(key).isNotNull()).groupBy(key).agg(agg.alias(name))
