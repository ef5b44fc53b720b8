"""Newest row per key, incremental filters and anti-join inserts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType
from pyspark.sql import functions as F

from .joins import join_on_keys

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _orderable(t: DataType) -> bool:
    if isinstance(t, (MapType, VariantType)):
        return False
    if isinstance(t, StructType):
        return all(_orderable(f.dataType) for f in t.fields)
    if isinstance(t, ArrayType):
        return _orderable(t.elementType)
    return True


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]) -> DataFrame:
    """The whole row with the greatest ``order_by`` tuple for every key.

    Written as a grouped maximum rather than a window: the aggregate is
    computed partially before the shuffle, so a key holding a large share of
    the rows costs one row per input partition, not one task holding them all.
    The maximum is taken over one struct that leads with the order columns,
    which is cheaper than ``max_by``; when a column cannot be ordered (maps,
    variants) ``max_by`` is used instead.  Keys compare exactly (NULL is one
    key).  ``order_by`` must be unique within a key for a deterministic result.
    """
    rest = [c for c in df.columns if c not in keys]
    order = [_col(c).alias(f"_o{i}") for i, c in enumerate(order_by)]
    if all(_orderable(df.schema[c].dataType) for c in rest):
        kept = F.max(F.struct(*order, *[F.col(c) for c in rest])).alias("_kept")
    else:
        kept = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*order)).alias("_kept")
    return df.groupBy(*keys).agg(kept).select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in rest])


def insert_missing(target_keys: DataFrame, batch: DataFrame, keys: Sequence[str],
                   order_by: Sequence[ColumnLike]) -> DataFrame:
    """Rows of ``batch`` whose key is not stored yet; repeats in the batch collapse to one."""
    return join_on_keys(latest_per_key(batch, keys, order_by), target_keys.select(*keys).distinct(), keys, "left_anti")


LOW_WATER = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)


def high_water_mark(stored: DataFrame | None, column: str):
    """The greatest stored value of ``column``; None when nothing is stored."""
    if stored is None:
        return None
    return stored.agg(F.max(column).alias("m")).first()["m"]


def after_high_water(source: DataFrame, column: str, mark, default=LOW_WATER) -> DataFrame:
    """Rows strictly newer than the stored mark, or than ``default`` when nothing is stored.

    The mark is one scalar, so it is applied as a literal predicate that can
    reach the Parquet scan as a pushed filter.
    """
    bound = default if mark is None else mark
    return source.where(F.col(column) > F.lit(bound))
