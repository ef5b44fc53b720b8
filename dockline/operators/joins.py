"""Equality joins in which NULL is a key value like any other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``left.join(right, keys, how)``, but rows with NULL keys meet each other too.

    Loads must know stored rows again whose key is missing; with plain
    equality they would be added once more by every run.
    """
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    joined = left.join(renamed, same, how)
    if how in ("left_anti", "left_semi"):
        return joined
    rest = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return joined.select(*(F.coalesce(k, f"_right_{k}").alias(k) for k in keys), *rest)
