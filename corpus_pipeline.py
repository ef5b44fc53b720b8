"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, tables_dir)``
and returns a table; all but the last keep the columns of ``documents`` and
leave out what their operator rejects.  A document with a null id can't be
named in a decision and stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm import curve_packing, decontamination, languages, ngram_join, text_index
from dockline.llm.ordering import written
from dockline.llm.tokens import tokenizer_file
from dockline.sources.tables import read_table


def without(docs: DataFrame, decisions: DataFrame, rejected: Column) -> DataFrame:
    """The documents whose decision is not to reject them."""
    return docs.join(decisions.where(rejected).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a known language; those without any letter go."""
    return without(docs, languages.predict_languages(docs), F.col("lang_pred") == languages.UNKNOWN)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return without(docs, text_index.exact_duplicates(docs), ~F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without(docs, ngram_join.near_duplicates(docs), F.col("doc_id") != F.col("component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with little or no benchmark text."""
    return without(docs, decontamination.contamination(docs, read_table(spark, tables_dir, "benchmark")), F.col("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of all remaining documents as pieces of full sequences."""
    return curve_packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("languages", keep_languages),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next stage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
