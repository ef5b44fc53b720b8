"""Type 1 upsert of a keyed snapshot table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import join_on_keys


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str], run_ts) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``, like ``INSERT ... ON CONFLICT DO UPDATE``.

    A matched key takes every attribute from the source, NULLs included, keeps
    its ``created_at`` and gets ``updated_at = run_ts`` even when nothing
    changed.  New keys are inserted with both times at ``run_ts``.  Keys absent
    from the source keep their stored row.  ``source`` must be unique on keys.  NULL is a key value.
    """
    attrs = [c for c in source.columns if c not in keys]
    ts = F.lit(run_ts).cast("timestamp")
    src = source.withColumn("_in_source", F.lit(True))
    if target is None:
        return src.select(*keys, *attrs, ts.alias("created_at"), ts.alias("updated_at"))
    tgt = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in attrs + ["created_at", "updated_at"]])
    joined = join_on_keys(src, tgt, keys, "full_outer")
    hit = F.coalesce(F.col("_in_source"), F.lit(False))
    out = [F.when(hit, F.col(c)).otherwise(F.col(f"_t_{c}")).alias(c) for c in attrs]
    created = F.when(hit, F.coalesce(F.col("_t_created_at"), ts)).otherwise(F.col("_t_created_at"))
    updated = F.when(hit, ts).otherwise(F.col("_t_updated_at"))
    return joined.select(*keys, *out, created.alias("created_at"), updated.alias("updated_at"))
