"""Micro-batch sinks that are exactly once across restarts.

Every micro-batch writes under a folder named by its batch id, replacing
that folder if the batch is replayed after a failure, so the union of the
folders never counts a batch twice.  Snapshot sinks publish a new version
of a keyed table per batch through :class:`~dockline.sources.store.TableStore`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators.latest import latest_per_key
from ..sources.store import TableStore, path_exists


def batch_append(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending each micro-batch under ``path/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batches written by :func:`batch_append`, without the batch column."""
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return empty
    return spark.read.schema(schema).parquet(path).select(*empty.columns)


def newest_upsert(store: TableStore, name: str, keys: Sequence[str], order: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function keeping the newest row per key (by ``order``) in a snapshot table.

    Replaying a batch yields the same snapshot, because the newest row per
    key does not depend on how often a row is seen.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        current = store.read(name)
        rows = batch if current is None else current.unionByName(batch)
        store.publish({name: latest_per_key(rows, keys, order)})
    return write


def run_available(stream_writer) -> None:
    """Process everything available now, then stop."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
