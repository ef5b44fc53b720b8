"""Feed documents and their entity records.

Every job that looks inside fetched bodies starts here: filter the landing
log by source and feed (pushed to the scan), parse each body once into a
variant, unnest entity arrays, and drop the body straight after unnesting so
that large payloads never travel through a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsontext
from ..functions.json import vget, with_document, with_validity
from ..operators.batches import map_batches

MAIN_SOURCE = "bike-share-json"
SECOND_SOURCE = "bike-share-gbfs"
CATALOG_SOURCE = "open-data-catalog"
DATA_FEEDS = ["system_information", "station_information", "station_status",
              "system_pricing_plans", "system_regions"]
INDEX_FEED = "gbfs"
# keys of data that hold entity lists, in order of precedence
RECORD_KEYS = ["stations", "plans", "regions"]

LINEAGE = ["fetch_id", "load_batch_id", "source_name", "feed_name", "api_url", "fetched_at"]


def parsed(fetches: DataFrame, sources: Sequence[str] | None = None,
           feeds: Sequence[str] | None = None, keep_body: bool = False) -> DataFrame:
    """Rows whose body is one valid JSON value, with the parsed ``doc`` variant."""
    df = fetches
    if sources is not None:
        df = df.where(F.col("source_name").isin(list(sources)))
    if feeds is not None:
        df = df.where(F.col("feed_name").isin(list(feeds)))
    cols = LINEAGE + ["body"]
    out = with_document(df.select(*cols)).where(F.col("doc").isNotNull())
    return out if keep_body else out.drop("body")


def record_list(doc: Column) -> tuple[Column, Column]:
    """(present, records) for the first key of data among stations, plans, regions.

    ``present`` tells whether one of the keys exists; ``records`` is its value
    as an array of variants, NULL when that value is not a list.
    """
    present = F.lit(None).cast("string")
    for key in reversed(RECORD_KEYS):
        present = F.when(vget(doc, f"$.data.{key}").isNotNull(), F.lit(key)).otherwise(present)
    arr = F.lit(None).cast("array<variant>")
    for key in reversed(RECORD_KEYS):
        arr = F.when(present == key, vget(doc, f"$.data.{key}", "array<variant>")).otherwise(arr)
    return present, arr


def feed_records(docs: DataFrame) -> DataFrame:
    """One row per entity record: lineage, ``position`` from 0 and ``record`` (variant).

    The first key of ``data`` present among stations, plans and regions
    decides, even when its list is empty; without any of them ``data`` itself
    is the single record at position 0.
    """
    present, arr = record_list(F.col("doc"))
    data = vget(F.col("doc"), "$.data")
    single = F.array(F.struct(F.lit(0).alias("pos"), data.alias("col")))
    listed = F.transform(arr, lambda x, i: F.struct(i.alias("pos"), x.alias("col")))
    items = F.when(present.isNotNull(), listed).when(data.isNotNull(), single)
    rest = [c for c in docs.columns if c != "doc"]
    return (docs.select(*rest, F.explode(items).alias("_r"))
            .select(*rest, F.col("_r.pos").cast("int").alias("position"), F.col("_r.col").alias("record")))


def entity_records(fetches: DataFrame, feed: str, key: str, sources: Sequence[str] | None = (MAIN_SOURCE,)) -> DataFrame:
    """Elements of ``data.<key>`` of valid documents of one feed, with lineage."""
    docs = parsed(fetches, sources, [feed])
    items = vget(F.col("doc"), f"$.data.{key}", "array<variant>")
    rest = [c for c in docs.columns if c != "doc"]
    return (docs.select(*rest, F.posexplode(items).alias("position", "record"))
            .withColumn("position", F.col("position").cast("int")))


def json_records(fetches: DataFrame, feed: str, key: str, record_schema: str,
                 sources: Sequence[str] | None = (MAIN_SOURCE,)) -> DataFrame:
    """Elements of ``data.<key>`` of valid documents of one feed, read with a known record schema.

    For entity lists of a known shape this is the fast path: validity is
    checked with a streaming tokenizer and ``from_json`` reads only the
    declared fields, never building the whole document.  Declare fields as
    ``string`` to get their text (numbers as written, booleans as
    ``true``/``false``, objects as JSON) and as ``variant`` where absent and
    JSON null must stay apart.  Output: lineage, ``position`` and the fields.
    """
    df = fetches
    if sources is not None:
        df = df.where(F.col("source_name").isin(list(sources)))
    df = with_validity(df.where(F.col("feed_name") == feed).select(*LINEAGE, "body")).where(F.col("valid"))
    items = F.from_json(F.col("body"), f"struct<data:struct<{key}:array<{record_schema}>>>")["data"][key]
    return (df.select(*LINEAGE, F.posexplode(items).alias("position", "_r"))
            .select(*LINEAGE, F.col("position").cast("int").alias("position"), "_r.*"))


def json_data(fetches: DataFrame, feed: str, data_schema: str, sources: Sequence[str] | None = (MAIN_SOURCE,)) -> DataFrame:
    """The ``data`` object of valid documents of one feed, read like ``json_records``; other ``data`` gives no row."""
    df = fetches
    if sources is not None:
        df = df.where(F.col("source_name").isin(list(sources)))
    df = with_validity(df.where(F.col("feed_name") == feed).select(*LINEAGE, "body")).where(F.col("valid"))
    is_object = F.json_object_keys(F.get_json_object("body", "$.data")).isNotNull()
    data = F.from_json(F.col("body"), f"struct<data:{data_schema}>")["data"]
    return df.where(is_object).select(*LINEAGE, data.alias("_d")).select(*LINEAGE, "_d.*")


LINEAGE_SCHEMA = ("fetch_id bigint, load_batch_id string, source_name string, feed_name string, api_url string, "
                  "fetched_at timestamp, position int")


def flat_records(fetches: DataFrame) -> DataFrame:
    """Lineage, ``position`` and ``fields`` of every record of the given feed documents, as they are written.

    ``fields`` maps the dotted path of each field that is no object to its
    text, NULL for JSON null.  Numbers and arrays keep their text.  A record
    that is no object has NULL ``fields``.
    """
    field = pa.field("fields", pa.map_(pa.string(), pa.string()))

    def read(record) -> tuple:
        return (jsontext.flat_fields(record) if isinstance(record, dict) else None,)

    return map_batches(fetches.select(*LINEAGE, "body"),
                       lambda batches: jsontext.read_records(batches, jsontext.feed_records, read, [field]),
                       f"{LINEAGE_SCHEMA}, fields map<string,string>")


def written_records(fetches: DataFrame, feed: str, key: str | None, plain: Sequence[str], as_json: Sequence[str]) -> DataFrame:
    """Lineage, ``position`` and one text column per named field of every element of ``data.<key>``, as they are written.

    Fields ``as_json`` are JSON text, in which JSON null, strings and lists
    differ; the others are plain text.  Without a key the ``data`` object is
    the one record.  A record that is no object has only NULL fields.
    """
    def records(document) -> list:
        data = document.get("data") if isinstance(document, dict) else None
        if key is None:
            return [data] if isinstance(data, dict) else []
        found = data.get(key) if isinstance(data, dict) else None
        return found if isinstance(found, list) else []

    def read(record) -> tuple:
        fields = record if isinstance(record, dict) else {}
        return (*(jsontext.plain_text(fields.get(name)) for name in plain),
                *(jsontext.json_text(fields[name]) if name in fields else None for name in as_json))

    columns = [pa.field(name, pa.string()) for name in [*plain, *as_json]]
    return map_batches(fetches.where(F.col("feed_name") == feed).select(*LINEAGE, "body"),
                       lambda batches: jsontext.read_records(batches, records, read, columns),
                       ", ".join([LINEAGE_SCHEMA, *(f"`{column.name}` string" for column in columns)]))


STATION_INFORMATION_RECORD = (
    "struct<station_id:string,name:string,physical_configuration:string,lat:string,lon:string,address:string,"
    "capacity:string,is_charging_station:string,rental_methods:array<string>,groups:array<string>,obcn:string,"
    "short_name:string,nearby_distance:string,_ride_code_support:string,rental_uris:variant>")
STATION_STATUS_RECORD = (
    "struct<station_id:string,num_bikes_available:string,num_bikes_disabled:string,num_docks_available:string,"
    "num_docks_disabled:string,last_reported:string,is_installed:string,is_renting:string,is_returning:string,"
    "status:string,traffic:variant,num_bikes_available_types:variant>")
PLAN_RECORD = "struct<plan_id:string,name:string,currency:string,price:string,description:string,is_taxable:string>"


NEWEST = ["fetched_at", "fetch_id", "position"]
