"""Leaving out rows that are stored already, and fetching chosen rows, without shuffling wide columns.

Keys are compared first, on their own.  The rows themselves, payloads
included, then only meet the few keys that matter, which every task gets.
Where those keys are too large to send, rows and keys meet in a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import join_on_keys

#: Keys up to this size go to every task.
SENT_BYTES = 64 << 20


def key_bytes(keys: DataFrame) -> int:
    """About how much memory the rows take; 0 only when there are none."""
    return keys.agg(F.sum(sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in keys.columns), F.lit(16)))).first()[0] or 0


def meet_keys(rows: DataFrame, found: DataFrame, keys: Sequence[str], how: str, sent_bytes: int = SENT_BYTES) -> DataFrame:
    """``rows`` joined with ``found`` on ``keys``; rows stay where they are unless ``found`` exceeds ``sent_bytes``."""
    return join_on_keys(rows, F.broadcast(found) if key_bytes(found) <= sent_bytes else found, keys, how)


def without_stored(rows: DataFrame, stored: DataFrame | None, keys: Sequence[str], sent_bytes: int = SENT_BYTES) -> DataFrame:
    """The rows whose key is not in ``stored``; NULL is a key value like any other.

    A load that brings only new rows, the usual case, joins nothing but keys.
    """
    if stored is None:
        return rows
    again = join_on_keys(rows.select(*keys).distinct(), stored.select(*keys), keys, "left_semi")
    if again.isEmpty():
        return rows
    return meet_keys(rows, again, keys, "left_anti", sent_bytes)
