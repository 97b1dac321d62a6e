"""The generic engine entry point: key, prepare, join, apply, combine, finish.

``param_join_apply`` is the whole model-to-data pattern in one call:

1. ``model_key`` is evaluated on the models as given, then ``prepare`` runs on
   them once per model (under ``naive`` once per pair, after the join); it must
   keep the columns it gets;
2. models and data meet on their keys through
   :func:`paramjoin.operators.model_join.model_join`, by broadcast when the
   prepared model table passes its size check, else by shuffle; without keys
   every datum meets every model;
3. ``apply`` maps every matching pair to zero or more deltas: a column
   expression giving an array (of structs or numbers) per pair;
4. ``combine`` reduces the deltas of each datum: aggregate expressions over
   the exploded deltas (``delta`` is the column name), so Spark aggregates
   partially before its shuffle; without ``combine`` the deltas are
   collected into one list per datum;
5. ``finalize`` turns the per-datum frame into the output.

A datum whose pairs give no delta still appears (with NULL aggregates, or
an empty list); a datum without any matching model does not, as in an inner
join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paramjoin.operators.model_join import DEFAULT_MAX_BROADCAST_ROWS, model_join
from paramjoin.session import checkpoint_root

DELTA = "delta"
KEY = "__key"


def param_join_apply(data: DataFrame, models: DataFrame, *, datum_cols: Sequence[str],
                     data_key=None, model_key=None,
                     apply: Callable[[], Column],
                     prepare: Callable[[DataFrame], DataFrame] | None = None,
                     combine: Sequence[Column] | None = None,
                     finalize: Callable[[DataFrame], DataFrame] | None = None,
                     condition: Column | None = None,
                     strategy: str = "auto",
                     max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Run the engine pattern; see the module docstring for the steps.

    ``datum_cols`` identify a datum (they should be a unique key of ``data``).
    ``apply`` is called with no arguments and returns a column over the
    joined pair row; data and model column names must not overlap.
    """
    if prepare is not None and strategy != "naive":
        if model_key is not None:
            models = models.withColumn(KEY, model_key if isinstance(model_key, Column) else F.col(model_key))
            model_key = KEY
        # stored once: the size check and the join below both read the stored rows
        checkpoint_root(models.sparkSession)
        models, prepare = prepare(models).checkpoint(), None
        if model_key is not None and KEY not in models.columns:
            raise ValueError("prepare must keep the columns of the models")
    pairs = model_join(data, models, data_key=data_key, model_key=model_key, prepare=prepare,
                       strategy=strategy, max_broadcast_rows=max_broadcast_rows,
                       condition=condition)
    # the pair function is evaluated in a projection of its own, where code
    # generation shares repeated subexpressions, and only then exploded
    deltas = (pairs.select(*datum_cols, apply().alias("__deltas"))
                   .select(*datum_cols, F.explode_outer("__deltas").alias(DELTA)))
    if combine is None:
        per = deltas.groupBy(*datum_cols).agg(F.collect_list(DELTA).alias("deltas"))
    else:
        per = deltas.groupBy(*datum_cols).agg(*combine)
    return finalize(per) if finalize is not None else per
