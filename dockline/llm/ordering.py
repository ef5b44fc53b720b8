"""Intermediate tables and running totals over a global order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_dir


def written(rows: DataFrame, purpose: str, **options: str) -> DataFrame:
    """The rows as a Parquet table in the session's shared folder: later steps reread it instead of repeating work."""
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class StepTables:
    """Tables written between the steps of one job; each can be deleted once no later step reads it."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, {}

    def write(self, rows: DataFrame, purpose: str, **options: str) -> DataFrame:
        """Like ``written``; ``purpose`` also names the table for ``delete``."""
        self.paths[purpose] = path = new_work_dir(self.spark, purpose)
        rows.write.options(**options).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def delete(self, *purposes: str) -> None:
        """Delete tables that this object wrote; names it didn't write are passed over."""
        for path in filter(None, (self.paths.pop(p, None) for p in purposes)):
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def running_totals(rows: DataFrame, order: list[str], totals: dict[str, str]) -> DataFrame:
    """Add, for each ``{new column: value column}``, the sum of the values of all rows before a row.

    Rows are sorted into key ranges; each range adds up on its own and starts
    from the total of the ranges before it, of which there are as many as
    shuffle partitions.  ``order`` should leave no ties.
    """
    ranged = written(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ordered")
    sums = ranged.groupBy("_range").agg(*(F.sum(v).alias(f"_sum_{k}") for k, v in totals.items()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("_range", *(F.coalesce(F.sum(f"_sum_{k}").over(before), F.lit(0)).alias(f"_base_{k}") for k in totals))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *(F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"_in_{k}") for k, v in totals.items()))
    return local.join(bases, "_range").select(
        *rows.columns, *((F.col(f"_in_{k}") + F.col(f"_base_{k}")).cast("long").alias(k) for k in totals))
