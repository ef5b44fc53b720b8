"""A compressed store of token ids: one wavelet matrix per shard.

A shard holds the ids of consecutive documents as bit planes, highest bit
first.  Each plane stably moves the zeros before the ones, so that counting
the ones before a position (rank) leads from plane to plane: a token can be
read, an id counted in any range and its n-th occurrence found without
unpacking the shard.  Shards are rows of a Parquet table, so any store that
Spark reads and writes will do.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.batches import map_batches
from ..session import new_work_dir
from ..sources.tables import read_table
from .tokens import encoder, tokenizer_file
from .words import slices

SHARD_TOKENS = 1 << 20
RANK_BITS = 512
END_ID = 1


@dataclass
class WaveletMatrix:
    """Token ids as bit planes with a count of ones before every ``RANK_BITS`` bits."""

    size: int
    planes: list[np.ndarray]
    zeros: list[int]
    ranks: list[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, zeros, ranks = [], [], []
        rest = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for level in range(bits - 1, -1, -1):
            ones = (rest & rest.dtype.type(1 << level)) != 0
            packed = np.packbits(ones, bitorder="little")
            packed = np.pad(packed, (0, -len(packed) % (RANK_BITS // 8)))
            counts = np.bitwise_count(packed.view(np.uint64)).reshape(-1, RANK_BITS // 64).sum(1)
            planes.append(packed)
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4"))
            zeros.append(len(rest) - int(ranks[-1][-1]))
            rest = np.concatenate([rest[~ones], rest[ones]])
        return cls(len(ids), planes, zeros, ranks)

    def _ones(self, level: int, at: int) -> int:
        """Ones of a plane before position ``at``."""
        block = at // RANK_BITS
        part = self.planes[level][block * RANK_BITS // 8:(at + 7) // 8]
        bits = np.unpackbits(part, bitorder="little")[:at - block * RANK_BITS]
        return int(self.ranks[level][block]) + int(bits.sum())

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at >> 3]) >> (at & 7) & 1

    def access(self, at: int) -> int:
        """The token at a position."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, at), self._ones(level, at)
            value = value << 1 | bit
            at = zeros + ones if bit else at - ones
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences within ``start:end`` stand after the last plane."""
        bits = len(self.planes)
        if token < 0 or token >> bits:
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, end)
            start, end = (zeros + a, zeros + b) if token >> (bits - 1 - level) & 1 else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often the token occurs within ``start:end``."""
        a, b = self._range(token, start, self.size if end is None else end)
        return b - a

    def find(self, token: int, n: int) -> int | None:
        """The position of the token's occurrence number ``n`` (from 0), or None."""
        a, b = self._range(token, 0, self.size)
        if not 0 <= n < b - a:
            return None
        at = a + n
        for level in range(len(self.planes) - 1, -1, -1):
            one = at >= self.zeros[level]
            wanted = at - self.zeros[level] + 1 if one else at + 1
            low, high = 0, self.size - 1
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                if (ones if one else middle + 1 - ones) >= wanted:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at

    def decode(self) -> np.ndarray:
        """All tokens in order, plane by plane from the lowest."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        values = np.zeros(self.size, kind)
        for shift, level in enumerate(range(len(self.planes) - 1, -1, -1)):
            ones = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            above = np.empty(self.size, kind)
            above[~ones] = values[:self.zeros[level]]
            above[ones] = values[self.zeros[level]:] | kind(1 << shift)
            values = above
        return values.astype("<u4")


def _shard_schema(kind: str) -> str:
    return (f"part int, shard int, doc_ids array<{kind}>, lengths array<bigint>, n_tokens bigint, "
            "zeros array<bigint>, planes array<binary>, ranks array<binary>")


def read_shard(row) -> WaveletMatrix:
    """The wavelet matrix of one row of a token store."""
    return WaveletMatrix(int(row["n_tokens"]), [np.frombuffer(p, np.uint8) for p in row["planes"]],
                         [int(z) for z in row["zeros"]], [np.frombuffer(r, "<u4") for r in row["ranks"]])


def write_token_store(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the ids of all documents, each followed by ``end_id``, in ascending order of ``doc_id``.

    Documents are sorted into ranges of ids, and each task writes its range as
    shards of about ``shard_tokens`` tokens (a longer document makes a longer
    shard).  A null text is empty and stores its end id alone; null ids come
    first; repeated ids are all stored, in order of a hash of their texts.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def shards(batches):
        encode = encoder(tokenizer)
        bits = max(int(encode.tokenizer.get_vocab_size()) - 1, end_id).bit_length()
        part, shard = TaskContext.get().partitionId(), 0
        docs, lengths, ids, held = [], [], [], 0

        def packed():
            matrix = WaveletMatrix.build(np.concatenate(ids), bits)
            row = {"part": part, "shard": shard, "doc_ids": pa.concat_arrays(docs), "lengths": np.concatenate(lengths),
                   "n_tokens": matrix.size, "zeros": matrix.zeros, "planes": [p.tobytes() for p in matrix.planes],
                   "ranks": [r.tobytes() for r in matrix.ranks]}
            types = [pa.int32(), pa.int32(), pa.list_(docs[0].type), pa.list_(pa.int64()), pa.int64(),
                     pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

        for batch in slices(batches, "text"):
            got, offsets = encode.encode(batch.column("text"), end_id)
            docs.append(batch.column("doc_id"))
            lengths.append(np.diff(offsets))
            ids.append(got)
            held += len(got)
            if held >= shard_tokens:
                yield packed()
                docs, lengths, ids, held, shard = [], [], [], 0, shard + 1
        if docs:
            yield packed()

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    map_batches(ordered, shards, _shard_schema(kind)).write.option("compression", "zstd").parquet(path)


def read_token_store(spark: SparkSession, path: str, **summaries: Column) -> DataFrame:
    """``doc_id, start, n_tokens`` and ``ids`` of every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.  With ``summaries``, those columns
    of ``ids`` are returned in their place and the ids stay where they are read.
    """
    stored = spark.read.parquet(path)
    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()

    def unpack(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = read_shard({c: row.column(c)[0].as_py() for c in ("n_tokens", "planes", "zeros", "ranks")}).decode()
                lengths = row.column("lengths").flatten().to_numpy()
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                n = len(lengths)
                step = max(1, n * SHARD_TOKENS // (4 * max(1, len(ids))))
                for a in range(0, n, step):
                    b = min(n, a + step)
                    data = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), b - a, [None, pa.py_buffer((offsets[a:b + 1] - offsets[a]) * 4),
                                                   pa.py_buffer(ids[offsets[a]:offsets[b]])]).cast(pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(b - a, row.column("part")[0].as_py()), pa.int32()),
                         pa.array(np.full(b - a, row.column("shard")[0].as_py()), pa.int32()),
                         row.column("doc_ids").flatten().slice(a, b - a), pa.array(offsets[a:b]),
                         pa.array(lengths[a:b]), data], ["part", "shard", "doc_id", "at", "n_tokens", "ids"])

    before = (Window.unboundedPreceding, -1)
    sizes = stored.select("part", "shard", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(*before)), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("shard").rowsBetween(*before)
    starts = sizes.withColumn("before", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(parts, "part").select(
        "part", "shard", (F.col("base") + F.col("before")).alias("base"))
    documents = map_batches(stored, unpack, f"part int, shard int, doc_id {kind}, at bigint, n_tokens bigint, ids binary")
    shown = summaries or {"ids": F.col("ids")}
    read = documents.select("part", "shard", "doc_id", "at", "n_tokens", *(c.alias(k) for k, c in shown.items()))
    return read.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", *shown)


def document_token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the ids of all documents and reads them back: position, length and checksum of each."""
    path = new_work_dir(spark, "token-store")
    write_token_store(read_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_store(spark, path, ids_crc32=F.crc32("ids"))
