"""Headed CSV export of feed documents, one CSV per feed URL.

All documents are written by one job: every record becomes one CSV line,
the header is the union of the document's flattened column paths, and
``partitionBy`` puts each URL's lines into its own folder.  A document's
lines are kept together in one task (a document is at most some hundred
kilobytes), sorted so the header comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def csv_field(value: Column) -> Column:
    """A CSV field: quoted when it holds a comma, quote or line break."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    needs = value.rlike('[",\r\n]')
    return F.coalesce(F.when(needs, quoted).otherwise(value), F.lit(""))


def file_key(feed_name: Column, api_url: Column) -> Column:
    """File name of a feed URL's CSV: the feed name, spaces as underscores, plus a URL digest."""
    return F.concat(F.replace(feed_name, F.lit(" "), F.lit("_")), F.lit("-"), F.substring(F.sha2(api_url, 256), 1, 12))


def write_csv_per_url(urls: DataFrame, records: DataFrame, path: str) -> None:
    """Write records ``(api_url, line, fields)`` as one headed CSV for each of ``urls`` ``(api_url, feed_name)``.

    ``line`` numbers the records of a URL; ``fields`` maps column names to
    values.  Every record gets its line, also without fields.  A URL without
    records gets a file with an empty header.
    """
    found = (records.select("api_url", F.explode(F.map_keys("fields")).alias("_c")).groupBy("api_url")
             .agg(F.sort_array(F.collect_set("_c")).alias("_cols")))
    cols = urls.join(found, "api_url", "left").withColumn("_cols", F.coalesce("_cols", F.array().cast("array<string>")))
    body = records.join(cols, "api_url").select(
        "api_url", "feed_name", F.col("line").cast("long").alias("_n"),
        F.array_join(F.transform("_cols", lambda c: csv_field(F.element_at(F.col("fields"), c))), ",").alias("_text"))
    header = cols.select("api_url", "feed_name", F.lit(-1).cast("long").alias("_n"),
                         F.array_join(F.transform("_cols", csv_field), ",").alias("_text"))
    out = header.unionByName(body).withColumn("file", file_key(F.col("feed_name"), F.col("api_url")))
    (out.repartition("file").sortWithinPartitions("file", "_n").select("file", F.col("_text").alias("value"))
     .write.mode("overwrite").partitionBy("file").text(path))
