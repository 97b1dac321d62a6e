"""Running stream jobs until they have caught up, and idempotent batch sinks.

Every stream job here reads files (a folder, or a single file) with a
declared schema, keeps its progress in a checkpoint folder, and is started
with ``trigger(availableNow=True)``: it processes everything that has arrived
since the last run in bounded micro-batches and stops. Run it again (after a
stop, a crash or an executor loss) with the same checkpoint and it goes on
from the last committed batch.

Exactly-once output comes from two patterns:

* batch folders: ``foreachBatch`` writes micro-batch ``N`` into
  ``<table>/batch_id=N`` with overwrite. A batch that is replayed after a
  failure has the same input (the offsets are logged before it runs), so it
  replaces its own earlier, possibly partial, output and nothing else.
* complete-mode aggregates: the running result lives in the state store;
  every batch writes the whole (small, key-bounded) result table to its own
  folder. Readers take the newest one, so a complete table is there while the
  next is written. Older versions stay until whoever owns the folder removes them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paramjoin.sources.tables import SCHEMAS

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep large de-duplication state on local disk
    (RocksDB) rather than on the JVM heap; the session's setting comes back after."""
    before = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_PROVIDER, before)


def read_stream(spark: SparkSession, path: str, table: str,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream over the parquet files of ``path`` with the table's schema.

    ``path`` may be a folder or a single file; its last component is read as
    a one-name glob, which the file source accepts in both cases.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str,
                        timeout_s: float | None = None) -> None:
    """Start the query, process all input that has arrived, and stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination(timeout_s)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def batch_folder_sink(table_path: str,
                      build: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that writes ``build(batch)`` to its batch folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")
    return write


def _batch_folders(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.option("basePath", table_path).parquet(f"{table_path.rstrip('/')}/batch_id=*")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return None


def read_batch_folders(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """All committed batch folders of a table written by :func:`batch_folder_sink`.

    An empty stream leaves no folder; the result is then empty with ``schema``.
    """
    df = _batch_folders(spark, table_path)
    if df is None:
        return spark.createDataFrame([], schema)
    cols = [f.split()[0] for f in schema.split(",")]
    return df.select(*cols)


def read_newest_batch(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The table as the last batch wrote it, where each batch writes the whole
    table; None before the first one."""
    df = _batch_folders(spark, table_path)
    if df is None:
        return None
    newest = df.agg(F.max("batch_id")).first()[0]
    return df.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")
