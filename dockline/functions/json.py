"""JSON documents as Spark variants.

A body is parsed once with ``try_parse_json`` into a ``VARIANT`` column and
then navigated with ``variant_get``.  Variants keep apart the four inputs the
loaders must distinguish: an absent key (SQL NULL), JSON ``null`` (a variant
null), blank text and a proper value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON white space: the characters trimmed before looking at a document's ends.
JSON_WHITESPACE = " \t\n\r"


EDGE = 4096  # characters inspected at each end before falling back to the whole text


ROOT_TYPES = {"{": "object", "[": "array", '"': "string", "t": "boolean", "f": "boolean", "n": "null"}


def root_type_of(c0: Column) -> Column:
    """JSON type of a document's root from its first non-white-space character (used once)."""
    lookup = F.create_map(*[F.lit(x) for kv in ROOT_TYPES.items() for x in kv])
    return F.coalesce(F.element_at(lookup, c0), F.lit("number"))


def _ends(df: DataFrame, body: str) -> DataFrame:
    """Adds _c0 and _c1, the first and last non-white-space characters.

    Each stage refers to its inputs once, so when Catalyst substitutes the
    stages into a pushed-down filter the expression grows linearly.
    """
    b, ws = F.col(body), F.lit(JSON_WHITESPACE)
    edges = (df.withColumn("_h", F.substring(F.ltrim(F.substring(b, 1, EDGE), ws), 1, 1))
             .withColumn("_t", F.right(F.rtrim(F.substring(b.cast("binary"), -EDGE, EDGE).cast("string"), ws), F.lit(1))))
    return (edges.withColumn("_c0", F.coalesce(F.nullif(F.col("_h"), F.lit("")), F.substring(F.ltrim(b, ws), 1, 1)))
            .withColumn("_c1", F.coalesce(F.nullif(F.col("_t"), F.lit("")), F.right(F.rtrim(b, ws), F.lit(1))))
            .drop("_h", "_t"))


# a whole document: a container or string root closes with its own character; other roots are scalars
WHOLE_DOCUMENT = r'^(\{\}|\[\]|""|[^\[{"].)$'


def is_one_value(body: Column) -> Column:
    """Whether nothing follows the first JSON value: as an array item and as a field it stays alone."""
    return ((F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1)
            & (F.size(F.json_object_keys(F.concat(F.lit('{"x":'), body, F.lit("}")))) == 1))


def _generated(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Adds columns through a one-row generator.

    Filters on generator output are not pushed below the generator, so the
    expressions are evaluated once per row instead of being copied into
    every filter that uses them.
    """
    row = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select(*df.columns, F.inline(F.array(row)))


def with_document(df: DataFrame, body: str = "body", name: str = "doc", root: str | None = None) -> DataFrame:
    """Adds ``name``: the body parsed into a variant, NULL unless the whole text is one JSON value.

    ``try_parse_json`` stops after the first value, so a container root must
    also end with its closing bracket for trailing text to be rejected.  With
    ``root`` a column of that name holds the root's JSON type.  The parse runs
    once per row.
    """
    staged = _ends(df, body)
    whole = F.concat(F.col("_c0"), F.col("_c1")).rlike(WHOLE_DOCUMENT)
    out = _generated(staged, {name: F.when(whole & is_one_value(F.col(body)), F.try_parse_json(F.col(body)))})
    if root:
        out = out.withColumn(root, F.when(F.col(name).isNotNull(), root_type_of(F.col("_c0"))))
    return out.drop("_c0", "_c1")


def with_validity(df: DataFrame, body: str = "body", name: str = "valid", root: str | None = None) -> DataFrame:
    """Adds ``name``: whether the whole text is one JSON value, without building a variant.

    Object and array roots are checked with Jackson's streaming tokenizer
    (``json_object_keys`` / ``json_array_length`` skip nested values without
    materialising them), which is cheaper than parsing into a variant when
    only validity is needed; scalar roots are tiny and parsed directly.  With
    ``root`` a column of that name holds the root's JSON type.
    """
    staged = _ends(df, body)
    b = F.col(body)
    staged = staged.withColumn("_whole", F.concat(F.col("_c0"), F.col("_c1")).rlike(WHOLE_DOCUMENT))
    kind = F.col("_c0")
    ok = (F.when(kind == "{", F.json_object_keys(b).isNotNull())
          .when(kind == "[", F.json_array_length(b).isNotNull())
          .otherwise(F.try_parse_json(b).isNotNull()))
    out = _generated(staged, {name: F.coalesce(F.col("_whole") & ok & is_one_value(b), F.lit(False))})
    if root:
        out = out.withColumn(root, F.when(F.col(name), root_type_of(F.col("_c0"))))
    return out.drop("_c0", "_c1", "_whole")


def vget(v: Column, path: str, type_: str | None = None) -> Column:
    """``variant_get`` at a JSON path; without a type the result stays a variant."""
    if type_ is None:
        return F.try_variant_get(v, path, "variant")
    return F.try_variant_get(v, path, type_)


def vtext(v: Column, path: str) -> Column:
    """Text of the value at ``path``: strings unquoted, other values as JSON text.

    Absent keys and JSON null give NULL.
    """
    return F.variant_get(v, path, "string")


def integer_text(v: Column, path: str) -> Column:
    """Like ``vtext``, but other numbers keep a decimal point, so that 12.0 is not taken for the integer 12."""
    text = vtext(v, path)
    integral = ~F.schema_of_variant(vget(v, path)).rlike("^(DECIMAL|DOUBLE|FLOAT)") | text.rlike("[.eE]")
    return F.when(integral, text).otherwise(F.concat(text, F.lit(".0")))


def is_json_null(v: Column) -> Column:
    """True for a variant holding JSON null; NULL for a missing value."""
    return F.is_variant_null(v) & v.isNotNull()


# variant type names (the leading word of schema_of_variant) and the JSON type they stand for
VARIANT_JSON_TYPES = {
    "OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null",
    "TINYINT": "number", "SMALLINT": "number", "INT": "number", "BIGINT": "number", "DECIMAL": "number",
    "DOUBLE": "number", "FLOAT": "number",
}


def type_from_schema(schema: Column, names: dict[str, str] = VARIANT_JSON_TYPES) -> Column:
    """Type name looked up from a schema_of_variant text; the text is used once."""
    lookup = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    return F.element_at(lookup, F.regexp_extract(schema, r"^([A-Z]+)", 1))


def json_type(v: Column) -> Column:
    """JSON type name of a variant: object, array, string, number, boolean or null (NULL when missing)."""
    return type_from_schema(F.schema_of_variant(v))

