"""Token counts of documents, for budgets and length filters."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.batches import map_batches
from ..sources.tables import read_table
from .tokens import encoder, tokenizer_file
from .words import slices

MAX_TOKENS = 1024


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = MAX_TOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document.

    Arrow batches are cut into slices of equal size in bytes, and only the
    counts leave the Python worker.  A text of any length is encoded in short
    pieces that end where the tokenizer always ends a token.  A null text
    counts as empty (0 bytes, 0 tokens); repeated rows are counted each;
    other columns are ignored; an empty table gives an empty result.
    """
    def count(batches):
        encode = encoder(tokenizer)
        for part in slices(batches, "text"):
            sizes = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), sizes, pa.array(encode.count(part.column("text")), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    counted = map_batches(rows, count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document in the byte-level vocabulary, and whether it exceeds one training context."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
