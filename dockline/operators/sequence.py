"""Ordered per-key sequences without one task per key.

Comparing a reading with its predecessor needs the readings of a key in
order.  A plain ``Window.partitionBy(key)`` puts every reading of a key into
one task, which fails when one station sends a large share of all readings.
These helpers split each key's sequence into buckets (for example days) that
follow the order, work inside each (key, bucket) and bridge the bucket edges
through a small per-(key, bucket) summary table.  ``bucket`` must be
non-decreasing along the order within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ordered(cols: Sequence[str], descending: bool = False) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in cols]


def _with_part(df: DataFrame, keys: Sequence[str], bucket: str) -> DataFrame:
    """Add ``_part``, key and bucket as one value, in which rows without a key are equal to each other."""
    return df.withColumn("_part", F.struct(F.struct(*keys).alias("key"), F.col(bucket).alias("bucket")))


def neighbour_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                     bucket: str, direction: str = "previous", prefix: str | None = None) -> DataFrame:
    """Add the values of each row's previous (or next) row of the same key.

    New columns are ``<prefix><value>`` for every value and ``<prefix>exists``,
    which is false for a key's first (or last) row.  Rows with equal order
    within a key get an arbitrary but consistent sequence.
    """
    prefix = prefix or ("prev_" if direction == "previous" else "next_")
    back = direction == "previous"
    rows = _with_part(df, keys, bucket)
    w = Window.partitionBy("_part").orderBy(*_ordered(order))
    shift = F.lag if back else F.lead
    inner = rows.withColumn("_present", F.lit(True)).select(
        *rows.columns, *[shift(F.col(v)).over(w).alias(f"_i_{v}") for v in values], shift("_present").over(w).alias("_i_exists"))
    # the edge row of every bucket: last row for the previous direction, first row otherwise
    edge_order = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(v) for v in values])
    pick = F.max_by if back else F.min_by
    edges = rows.groupBy("_part").agg(pick(payload, edge_order).alias("_edge"))
    bw = Window.partitionBy("_part.key").orderBy(F.col("_part.bucket").asc())
    edges = edges.select("_part", shift("_edge").over(bw).alias("_nb"))
    joined = inner.join(edges, "_part", "left")
    inside = F.col("_i_exists").isNotNull()
    cols = [F.when(inside, F.col(f"_i_{v}")).otherwise(F.col(f"_nb.{v}")).alias(f"{prefix}{v}") for v in values]
    exists = (inside | F.col("_nb").isNotNull()).alias(f"{prefix}exists")
    return joined.select(*df.columns, *cols, exists)


def carry_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                  bucket: str, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` at or before each row of its key."""
    rows = _with_part(df, keys, bucket)
    w = (Window.partitionBy("_part").orderBy(*_ordered(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = rows.withColumn("_cf_in", F.last(F.col(value), ignorenulls=True).over(w))
    # buckets without a non-null value still need the carry from earlier buckets
    newest = F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*[F.col(c) for c in order])))
    bw = (Window.partitionBy("_part.key").orderBy(F.col("_part.bucket").asc())
          .rowsBetween(Window.unboundedPreceding, -1))
    before = rows.groupBy("_part").agg(newest.alias("_cf_last")).select(
        "_part", F.last("_cf_last", ignorenulls=True).over(bw).alias("_cf_before"))
    joined = inner.join(before, "_part", "left")
    return joined.select(*df.columns, F.coalesce("_cf_in", "_cf_before").alias(name))
