"""Deterministic surrogate keys at scale.

``row_number()`` over a whole table runs in a single task, and
``monotonically_increasing_id`` depends on the partitioning.  Here rows are
sorted into key ranges of about equal size, drawn from a sample of the data,
and written once.  Each range numbers its own rows, and the totals of the
ranges before it, of which there are as many as tasks, are added.  The
result equals ``start_after + row_number() OVER (ORDER BY order)``, whatever
the values have in common, and is the same on every rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir

#: ``monotonically_increasing_id`` holds the partition above these bits and the row's place in it below.
PLACE_BITS = 33


def assign_keys(df: DataFrame, key_col: str, order_by: Sequence[str], start_after: int = 0) -> DataFrame:
    """Add ``key_col`` numbering rows from ``start_after + 1`` in the given order; NULL comes first and is a value like any other."""
    spark, folder = df.sparkSession, new_work_dir(df.sparkSession, "numbered")
    ranged = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    ranged.withColumn("_place", F.monotonically_increasing_id()).write.parquet(folder)
    placed = spark.read.parquet(folder).withColumn("_range", F.shiftright("_place", PLACE_BITS))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    key = F.lit(start_after + 1) + F.col("_offset") + F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return placed.join(F.broadcast(offsets), "_range").select(*df.columns, key.cast("long").alias(key_col))


def max_key(df: DataFrame | None, key_col: str) -> int:
    if df is None:
        return 0
    value = df.agg(F.max(key_col)).first()[0]
    return int(value or 0)
