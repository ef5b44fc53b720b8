"""Shards of documents along a Hilbert curve over their metadata.

Several columns are quantised to a grid and documents are sorted by their
grid cell's place on a Hilbert curve.  Every file then covers a small range
in each of the columns at once, so filters on any of them skip most files
by their Parquet statistics.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.batches import ship_package
from ..session import new_work_dir
from ..sources.tables import read_table
from .hilbert import hilbert_index
from .ordering import running_totals, written

SHARDS = 40
FILE_BYTES = 256 << 20
GRID_BITS = 8
ROW_BYTES = 16


def as_number(column: str, kind: str) -> Column:
    """A number that keeps the column's order: strings give their first seven bytes."""
    if kind != "string":
        return F.col(column).cast("double")
    head = F.rpad(F.hex(F.substring(F.col(column).cast("binary"), 1, 7)), 14, "0")
    return F.conv(head, 16, 10).cast("double")


def curve_position(documents: DataFrame, dimensions: list[str]) -> Column:
    """Each row's place on the curve; every dimension is cut at its approximate quantiles, null is the lowest cell.

    The driver gets ``2 ** GRID_BITS`` cut points for each dimension.
    """
    numbers = [as_number(f"`{d}`", documents.schema[d].dataType.simpleString()) for d in dimensions]
    steps = [i / 2 ** GRID_BITS for i in range(1, 2 ** GRID_BITS)]
    found = documents.agg(*(F.percentile_approx(n, steps, 10_000).alias(f"q{i}") for i, n in enumerate(numbers))).first()
    cuts = [np.unique(np.array(q or [], float)) for q in found]

    @F.pandas_udf("bigint")
    def position(*columns: pd.Series) -> pd.Series:
        cells = [np.where(c.isna(), 0, np.searchsorted(q, c.fillna(0), "right") * (2 ** GRID_BITS - 1) // max(1, len(q)))
                 for c, q in zip(columns, cuts)]
        return pd.Series(hilbert_index(np.stack(cells, 1), GRID_BITS))

    return position(*numbers)


def run_number(cuts: list[tuple[int, int]]):
    """A column function: how many of the sorted cut points ``(curve, tie)`` are not after a row's own."""
    first = np.array(cuts, np.int64).reshape(-1, 2)

    @F.pandas_udf("int")
    def number(curve: pd.Series, tie: pd.Series) -> pd.Series:
        keys = np.concatenate([first, np.stack([curve, tie], 1)])
        is_row = np.arange(len(keys)) >= len(first)
        order = np.lexsort([is_row, keys[:, 1], keys[:, 0]])
        passed = np.empty(len(keys), np.int64)
        passed[order] = np.cumsum(~is_row[order])
        return pd.Series(passed[len(first):] - 1, dtype="int32")

    return number


def shard_documents(documents: DataFrame, path: str, dimensions: list[str], shards: int = SHARDS,
                    file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the documents to ``path`` as ``shards`` runs of the curve and return the written table.

    Shards hold equal counts of rows, at most one apart.  A shard is a folder
    with one ``run`` for every ``file_bytes`` of text, and ``slot`` numbers
    the shard's rows from 0 along the curve.  A document column named
    ``shard``, ``run`` or ``slot`` is replaced.  Null texts have no bytes, null
    metadata sorts first, rows that are equal in id and text stay together,
    and an empty table gives an empty result.

    The order is settled on narrow rows.  The driver gets one cut point for
    each run, and the texts are shuffled once, straight to their run.
    """
    ship_package(documents.sparkSession)
    spark, kept = documents.sparkSession, documents.drop("shard", "run", "slot")
    keyed = kept.select("*", curve_position(kept, dimensions).alias("_curve"), F.xxhash64("doc_id", "text").alias("_tie"))
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long")
    narrow = written(keyed.select("_curve", "_tie", size.alias("_size"), F.lit(1).alias("_one")), "curve")
    placed = running_totals(narrow, ["_curve", "_tie"], {"_rank": "_one", "_bytes": "_size"})
    shard = F.floor(F.col("_rank") * shards / max(1, narrow.count()))
    placed = written(placed.withColumn("_shard", shard.cast("int")), "places")
    base = placed.groupBy("_shard").agg(F.min("_bytes").alias("_base"), F.min("_rank").alias("_zero"))
    run = F.floor((F.col("_bytes") - F.col("_base")) / file_bytes).cast("int")
    runs = [tuple(r) for r in placed.join(base, "_shard").groupBy("_shard", run.alias("_run")).agg(
        F.min(F.struct("_curve", "_tie")).alias("cut"), F.min(F.col("_rank") - F.col("_zero")).alias("slot")).select(
        "cut._curve", "cut._tie", "_shard", "_run", "slot").sort("_curve", "_tie").collect()]
    known = spark.createDataFrame([(i, *r[2:]) for i, r in enumerate(runs)], "_n int, shard int, run int, _slot bigint")
    along = Window.partitionBy("_n").orderBy("_curve", "_tie")
    dealt = keyed.withColumn("_n", run_number([r[:2] for r in runs])("_curve", "_tie")).withColumn(
        "_row", F.row_number().over(along) - 1)
    # As many rows as files.
    sharded = dealt.join(F.broadcast(known), "_n").select(
        *kept.columns, (F.col("_slot") + F.col("_row")).alias("slot"), "shard", "run")
    sharded.write.partitionBy("shard", "run").parquet(path)
    return spark.read.schema(sharded.schema).parquet(path)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as 40 shards ordered by language, source and length, and lists what each shard holds."""
    path = new_work_dir(spark, "shards")
    stored = shard_documents(read_table(spark, tables_dir, "documents"), path, ["lang", "source", "n_chars"])
    text = F.coalesce("text", F.lit(""))
    return stored.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
