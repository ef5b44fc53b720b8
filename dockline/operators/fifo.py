"""First in, first out: which units that went in are the ones that come out.

A queue is a sequential thing, but what comes out follows from running
totals.  Number the units in the order in which they go in, and those that
come out in theirs; the n-th out is the n-th in.  Only units asked for while
the queue is empty have to be left out of the second numbering, and their
count is how far the running balance ever fell below zero.  So one busy queue
is summed up in many tasks, in ranges of its order, and matched in blocks of
its numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir

#: Units of one queue that are matched in one group.
BLOCK = 10_000


def unit_ranges(events: DataFrame, queue: str, order: Sequence[str], change: str) -> DataFrame:
    """Add ``_first`` and ``_end``, the numbers of the units that an event puts in or takes out.

    ``change`` is positive for units that go in and negative for units asked
    for; those that an empty queue cannot give have no number.  ``order``
    must be unique within a queue.
    """
    spark, folder = events.sparkSession, new_work_dir(events.sparkSession, "queue-ranges")
    # Written once, so that every later step sees the same ranges.
    events.repartitionByRange(queue, *order).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    here = Window.partitionBy(queue, "_range").orderBy(*order)
    upto, before = (here.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    rows = spark.read.parquet(folder).withColumn("_in", F.sum(F.greatest(F.col(change), F.lit(0))).over(upto))
    rows = rows.withColumn("_balance", F.sum(change).over(upto))
    rows = rows.withColumn("_low", F.min("_balance").over(upto)).withColumn("_low_before", F.min("_balance").over(before))

    earlier = Window.partitionBy(queue).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(queue, "_range").agg(
        F.max("_in").alias("_in"), F.sum(change).alias("_balance"), F.min("_low").alias("_low"))
    bases = totals.select(
        F.col(queue).alias("_queue"), F.col("_range").alias("_at"), "_low",
        *(F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_base_{c}") for c in ("in", "balance")))
    lowest = F.min(F.col("_base_balance") + F.col("_low")).over(
        Window.partitionBy("_queue").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1))
    bases = bases.select("_queue", "_at", "_base_in", "_base_balance", F.least(F.lit(0), lowest).alias("_base_low"))

    joined = rows.join(bases, F.col(queue).eqNullSafe(F.col("_queue")) & (F.col("_range") == F.col("_at")))
    came = F.col("_base_in") + F.col("_in")
    balance = F.col("_base_balance") + F.col("_balance")
    low, low_before = (F.least("_base_low", F.col("_base_balance") + F.col(c)) for c in ("_low", "_low_before"))
    # What is left in the queue is the balance above its lowest point; all else that came has gone.
    gone, gone_before = came - balance + low, came - (balance - F.col(change)) + low_before
    enters = F.col(change) > 0
    return joined.select(*events.columns, F.when(enters, came - F.col(change)).otherwise(gone_before).cast("long").alias("_first"),
                         F.when(enters, came).otherwise(gone).cast("long").alias("_end"))


def fifo_matches(events: DataFrame, queue: str, order: Sequence[str], change: str, values: Sequence[str]) -> DataFrame:
    """``queue, entered, left, units``: how many units went in with one event and out with another.

    ``entered`` and ``left`` are structs of the ``values`` of the two events.
    Units still in the queue at the end are in no row.
    """
    numbered = unit_ranges(events.where(F.col(change) != 0), queue, order, change).where("_first < _end")
    block = F.explode(F.sequence(F.expr(f"_first div {BLOCK}"), F.expr(f"(_end - 1) div {BLOCK}")))
    event = F.struct(*values)
    parts = numbered.select(queue, block.alias("_block"), "_first", "_end", F.when(F.col(change) > 0, event).alias("_entered"),
                            F.when(F.col(change) < 0, event).alias("_left"))
    parts = parts.withColumn("_first", F.greatest("_first", F.col("_block") * BLOCK)).withColumn(
        "_end", F.least("_end", (F.col("_block") + 1) * BLOCK))
    # Each side covers the numbers without a gap, so a unit belongs to the last event of either side that began before it.
    along = Window.partitionBy(queue, "_block").orderBy("_first", F.col("_left").isNull())
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)

    def latest(side: str, column: str):
        return F.last(F.when(F.col(side).isNotNull(), F.col(column)), ignorenulls=True).over(so_far)

    pieces = parts.select(
        queue, "_first", F.lead("_first").over(along).alias("_next"), latest("_entered", "_entered").alias("entered"),
        latest("_left", "_left").alias("left"), latest("_entered", "_end").alias("_a"), latest("_left", "_end").alias("_b"))
    units = F.least("_next", "_a", "_b") - F.col("_first")
    return pieces.where("entered IS NOT NULL AND left IS NOT NULL").select(queue, "entered", "left", units.alias("units")).where("units > 0")
