"""Packing documents into training sequences along a space-filling curve.

Similar documents get neighbouring places on a Hilbert curve, and the stream
of their tokens in curve order is cut into full sequences.  A sequence so
holds related documents, and only the last one needs padding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.batches import map_batches
from ..sources.tables import read_table
from .hilbert import hilbert_index
from .ordering import running_totals, written
from .tokens import encoder, tokenizer_file
from .words import SMALL_SLICE_BYTES, mix, slices

SEQUENCE_TOKENS = 4096
END_ID = 2
DIMENSIONS = 3
CURVE_BITS = 16
SPREAD = 4.0


def projection(size: int) -> np.ndarray:
    """A fixed row of ``DIMENSIONS`` values in -1..1 for every token id: hashing and random projection in one table."""
    cells = np.arange(size * DIMENSIONS, dtype=np.uint64).reshape(size, DIMENSIONS) + np.uint64(1)
    return (mix(cells * np.uint64(0x9E3779B97F4A7C15)) / 2.0 ** 63 - 1).astype(np.float32)


def curve_keys(ids: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The curve position of each document's mean token vector."""
    sums = np.add.reduceat(table[ids], offsets[:-1], axis=0) if len(ids) else np.zeros((0, DIMENSIONS))
    means = sums / np.diff(offsets)[:, None]
    cells = (np.tanh(SPREAD * means) + 1) / 2 * (2 ** CURVE_BITS - 1)
    return hilbert_index(cells.astype(np.int64), CURVE_BITS)


def encode_documents(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id, curve, n_tokens, ids`` of every document, its ids followed by ``end_id``.

    ``ids`` are little-endian, of 16 bits each when the vocabulary fits.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches):
        encoded = encoder(tokenizer)
        size = max(encoded.tokenizer.get_vocab_size(), end_id + 1)
        table, width = projection(size), id_type(size)
        for part in slices(batches, "text", SMALL_SLICE_BYTES):
            ids, offsets = encoded.encode(part.column("text"), end_id)
            data = ids.astype(width)
            packed = pa.Array.from_buffers(pa.binary(), part.num_rows, [
                None, pa.py_buffer((offsets * data.itemsize).astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(curve_keys(ids, offsets, table)), pa.array(np.diff(offsets)), packed],
                ["doc_id", "curve", "n_tokens", "ids"])

    return map_batches(rows, encode, f"doc_id {kind}, curve bigint, n_tokens bigint, ids binary")


def id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def pack_documents(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces ``doc_id, start, length, doc_tokens, sequence_id, offset, ids`` that fill sequences of ``length`` tokens.

    ``start`` counts the document's ids before the piece, ``offset`` those of
    the sequence; ``ids`` are little-endian unsigned 32-bit integers.  Only
    the last sequence is shorter.  A null text is empty and has its end id
    alone; repeated rows are packed each; an empty table gives no pieces.
    """
    tokens = written(encode_documents(documents, tokenizer, end_id).withColumn("row", F.monotonically_increasing_id()),
                     "encoded", compression="zstd")
    places = running_totals(tokens.select("row", "curve", "n_tokens"), ["curve", "row"], {"place": "n_tokens"})
    placed = tokens.select("row", "doc_id", "ids").join(places.select("row", "place"), "row").select("doc_id", "place", "ids")
    kind = tokens.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        width = id_type(max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1))
        for part in slices(batches, "ids"):
            flat = part.column("ids")
            at = np.frombuffer(flat.buffers()[1], np.int32, len(flat) + 1, flat.offset * 4).astype(np.int64)
            ids = np.frombuffer(flat.buffers()[2], width, (at[-1] - at[0]) // width.itemsize, int(at[0])).astype("<u4")
            begin = (at - at[0]) // width.itemsize
            place, total = part.column("place").to_numpy(), np.diff(begin)
            pieces = (place + total - 1) // length - place // length + 1
            doc = np.repeat(np.arange(len(total)), pieces)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = place[doc] // length + nth
            start = np.maximum(sequence * length, place[doc]) - place[doc]
            end = np.minimum((sequence + 1) * length - place[doc], total[doc])
            bounds = np.append(begin[doc] + start, len(ids)) * 4
            data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(end - start), pa.array(total[doc]),
                 pa.array(sequence), pa.array(place[doc] + start - sequence * length), data],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return map_batches(placed, cut, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, "
                                    "sequence_id bigint, offset bigint, ids binary")


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents into sequences of 4,096 tokens, related documents side by side."""
    return piece_digests(pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json")))
