"""Path-by-path difference of two JSON values, computed as a Spark job.

Pairs of variants are walked level by level.  At every level equal
sub-values are dropped, objects open to the union of their keys, arrays of
equal length open by index, and everything else (different types, a
one-sided key, arrays of different length, unequal scalars) becomes a
result row.  Types are strict: integers, decimals, booleans and strings never
compare equal to each other.  No Python runs: each level is one
explode over the surviving pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json import type_from_schema
from ..session import new_work_dir

#: Levels opened in one job; what lies deeper is opened by further jobs.
LEVELS = 6

# strict JSON types by variant type name: integers and other numbers differ
STRICT_TYPES = {
    "OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null",
    "TINYINT": "integer", "SMALLINT": "integer", "INT": "integer", "BIGINT": "integer",
    "DECIMAL": "float", "DOUBLE": "float", "FLOAT": "float",
}

# a list type that does not tell the type of each item
MERGED_ITEMS = r"ARRAY<(?!(STRING|BIGINT|BOOLEAN|VOID)>)"


def kind(v: Column) -> Column:
    """Strict JSON type: object, array, string, integer, float, boolean or null."""
    return type_from_schema(F.schema_of_variant(v), STRICT_TYPES)


def _same_scalar(lv: Column, rv: Column, k: Column) -> Column:
    as_float = F.try_variant_get(lv, "$", "double") == F.try_variant_get(rv, "$", "double")
    return F.when(k == "float", as_float).otherwise(F.to_json(lv) == F.to_json(rv))


def value_text(text: Column, k: Column) -> Column:
    """JSON text of a value of kind ``k``; a non-integer number keeps a decimal point (1.0, not 1)."""
    plain = ~text.contains(".") & ~text.contains("e") & ~text.contains("E")
    return F.when((k == "float") & plain, F.concat(text, F.lit(".0"))).otherwise(text)


def _child_path(parent: Column, key: Column) -> Column:
    return F.when(parent == "", key).otherwise(F.concat(parent, F.lit("."), key))


def _same_whole(lv: Column, rv: Column) -> Column:
    """Whether two values are surely equal by their texts and types; others may still turn out equal when opened.

    Variant text drops number formatting (1.0 is written 1), so the types
    count too.  They give a list one type for all its items, which hides
    where numbers of different kinds stand.
    """
    types = F.schema_of_variant(lv)
    same = (F.to_json(lv) == F.to_json(rv)) & (types == F.schema_of_variant(rv)) & ~types.rlike(MERGED_ITEMS)
    return F.coalesce(same, F.lit(False))


def _open_level(cur: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace every unfinished pair by the pairs of its children, by nothing if equal, or by itself as a result."""
    # most of a document is in its lists, and most of that is equal: it is dropped here instead of being opened
    in_list = F.col("path").contains("]")
    cur = cur.where(F.col("_done") | ~in_list | ~_same_whole(F.col("_l"), F.col("_r")))
    node_type = "struct<path:string,_l:variant,_r:variant,_done:boolean>"
    # members and items of each side, taken once per node in their own projection
    for side in ("_l", "_r"):
        v = F.when(~F.col("_done"), F.col(side))
        cur = (cur.withColumn(f"{side}m", F.try_variant_get(v, "$", "map<string,variant>"))
               .withColumn(f"{side}a", F.try_variant_get(v, "$", "array<variant>")))
    # only scalars need their schema read: that of a container takes a walk through all it holds
    for side in ("_l", "_r"):
        cur = cur.withColumn(f"{side}k", F.when(F.col("_done"), F.lit(None)).when(F.col(f"{side}m").isNotNull(), "object")
                             .when(F.col(f"{side}a").isNotNull(), "array").otherwise(kind(F.col(side))))
    l, r, path, lk, rk = (F.col(c) for c in ("_l", "_r", "path", "_lk", "_rk"))
    lm, rm, l_arr, r_arr = (F.col(c) for c in ("_lm", "_rm", "_la", "_ra"))
    both_obj = (lk == "object") & (rk == "object")
    both_arr = (lk == "array") & (rk == "array")
    same_len = both_arr & (F.size(l_arr) == F.size(r_arr))
    scalar = ~both_obj & ~both_arr & lk.isNotNull() & (lk == rk)
    differs = (lk.isNull() | rk.isNull() | (lk != rk) | (both_arr & ~same_len)
               | (scalar & ~F.coalesce(_same_scalar(l, r, lk), F.lit(False))))
    obj_children = F.transform(
        F.array_union(F.map_keys(lm), F.map_keys(rm)),
        lambda k: F.struct(_child_path(path, k).alias("path"), F.try_element_at(lm, k).alias("_l"),
                           F.try_element_at(rm, k).alias("_r"), F.lit(False).alias("_done")))
    arr_children = F.transform(
        F.arrays_zip(l_arr.alias("a"), r_arr.alias("b")),
        lambda z, i: F.struct(F.concat(path, F.lit("["), i.cast("string"), F.lit("]")).alias("path"),
                              z["a"].alias("_l"), z["b"].alias("_r"), F.lit(False).alias("_done")))
    itself = F.array(F.struct(path.alias("path"), l.alias("_l"), r.alias("_r"), F.lit(True).alias("_done")))
    nothing = F.array().cast(f"array<{node_type}>")
    step = (F.when(F.col("_done") | differs, itself)
            .when(both_obj, obj_children)
            .when(same_len, arr_children)
            .otherwise(nothing))
    return cur.select(*keys, F.explode(step).alias("_n")).select(*keys, "_n.*")


def json_diff(pairs: DataFrame, keys: Sequence[str], left: str = "left", right: str = "right") -> DataFrame:
    """(keys..., path, left_value, right_value) for every difference of two variant columns.

    A side that is missing at a path is NULL; JSON null is the text ``null``.
    Every level is one ``explode`` of the previous one; finished rows are
    carried along flagged as done.  Every ``LEVELS`` levels the rows are
    written out, and those that are not finished go on, until no value is left
    to open.
    """
    spark = pairs.sparkSession
    cur = pairs.select(*keys, F.lit("").alias("path"), F.col(left).alias("_l"), F.col(right).alias("_r"),
                       F.lit(False).alias("_done"))
    found = None
    while found is None or not cur.isEmpty():
        for _ in range(LEVELS):
            cur = _open_level(cur, keys)
        path = new_work_dir(spark, "differences")
        cur.write.parquet(path)
        opened = spark.read.schema(cur.schema).parquet(path)
        done, cur = opened.where("_done"), opened.where("NOT _done")
        found = done if found is None else found.unionByName(done)
    found = found.withColumn("_lk", kind(F.col("_l"))).withColumn("_rk", kind(F.col("_r")))
    return found.select(*keys, "path", value_text(F.to_json("_l"), F.col("_lk")).alias("left_value"),
                        value_text(F.to_json("_r"), F.col("_rk")).alias("right_value"))
