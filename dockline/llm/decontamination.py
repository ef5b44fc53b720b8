"""Finding benchmark passages inside training documents by winnowing.

A passage matters when ``WINDOW`` consecutive words of a benchmark item occur
in a document.  Of every such window only the smallest hash of its ``GRAM``
word n-grams is kept as a fingerprint.  Equal windows have equal fingerprints,
so every shared passage of ``WINDOW`` words or more meets at one, whatever
surrounds it; windows around a match are then compared as a whole.  Items
shorter than a window are looked for as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.batches import map_batches
from ..sources.tables import read_table
from .words import ALNUM, SMALL_SLICE_BYTES, Words, find_words, ngrams, slices

WINDOW = 13
GRAM = 5
BLOCK_BYTES = 16 << 20
HIT_SHARE = 20


class HashSet:
    """A sorted array of hashes behind a small table of bits that rejects most others at once."""

    def __init__(self, hashes: np.ndarray):
        self.sorted = np.unique(hashes)
        self.bits = max(16, min(24, len(self.sorted).bit_length() + 4))
        self.seen = np.zeros(1 << self.bits, bool)
        self.seen[self.sorted & np.uint64((1 << self.bits) - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions in ``hashes`` of members, their index in the sorted array)."""
        if not len(self.sorted):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        maybe = np.flatnonzero(self.seen[hashes & np.uint64((1 << self.bits) - 1)])
        at = np.minimum(np.searchsorted(self.sorted, hashes[maybe]), len(self.sorted) - 1)
        true = self.sorted[at] == hashes[maybe]
        return maybe[true], at[true]


def window_minima(grams: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    low, covered = grams, 1
    while covered < width:
        step = min(covered, width - covered)
        low, covered = np.minimum(low[:max(0, len(low) - step)], low[step:]), covered + step
    return low


def starts_within(words: Words, length: int) -> np.ndarray:
    """Positions where ``length`` words follow within the same text."""
    last = np.repeat(words.offsets[1:], words.counts) - length
    return np.flatnonzero(np.arange(len(words.hashes)) <= last)


@dataclass
class PassageIndex:
    """Fingerprints and windows of benchmark items, by window length, and the items that hold each window."""

    fingerprints: HashSet
    windows: dict[int, HashSet]
    owners: dict[int, tuple[np.ndarray, np.ndarray]]
    items: np.ndarray

    @classmethod
    def build(cls, ids: list[str], texts: pa.Array) -> PassageIndex:
        words = find_words(texts, ALNUM)
        item = np.repeat(np.arange(len(ids)), words.counts)
        minima = window_minima(ngrams(words.hashes, GRAM), WINDOW - GRAM + 1)
        long = starts_within(words, WINDOW)
        windows, owners = {}, {}
        for length in sorted({min(int(n), WINDOW) for n in words.counts if n}):
            at = long if length == WINDOW else words.offsets[:-1][words.counts == length]
            hashes = ngrams(words.hashes, length)[at]
            windows[length] = HashSet(hashes)
            pairs = np.unique(np.stack([np.searchsorted(windows[length].sorted, hashes), item[at]]), axis=1)
            owners[length] = np.searchsorted(pairs[0], np.arange(len(windows[length].sorted) + 1)), pairs[1]
        return cls(HashSet(minima[long]), windows, owners, np.array(ids, object))

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first word, length, item) of every benchmark window found; an item appears once for each place."""
        found = []
        for length, known in self.windows.items():
            at = starts_within(words, length)
            if length == WINDOW and len(at):
                minima = window_minima(ngrams(words.hashes, GRAM), WINDOW - GRAM + 1)[at]
                new = np.concatenate([[True], minima[1:] != minima[:-1]])
                hit = np.zeros(int(new.sum()), bool)
                hit[self.fingerprints.find(minima[new])[0]] = True
                at = at[hit[np.cumsum(new) - 1]]
                hashes = window_hashes(words.hashes, at, length)
            else:
                hashes = ngrams(words.hashes, length)[at]
            where, window = known.find(hashes)
            first, owner = self.owners[length]
            n = first[window + 1] - first[window]
            source = np.repeat(first[window] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            found.append((np.repeat(at[where], n), np.full(n.sum(), length), owner[source]))
        if not found:
            return (np.zeros(0, np.int64),) * 3
        return tuple(np.concatenate(c) for c in zip(*found))


def window_hashes(hashes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The n-gram hashes at some positions only."""
    rows = hashes[at[:, None] + np.arange(length)]
    return ngrams(rows.ravel(), length)[::length] if len(at) else np.zeros(0, np.uint64)


def covered_spans(first: np.ndarray, length: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(begins, ends) of the runs of positions below ``n`` that some window covers."""
    change = np.bincount(first, minlength=n + 1) - np.bincount(first + length, minlength=n + 1)
    inside = np.concatenate([[0], (np.cumsum(change)[:n] > 0).astype(np.int8), [0]])
    edge = np.diff(inside)
    return np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)


def find_passages(documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_words, spans, items`` of every document.

    ``spans`` are the runs of words ``{begin, end}`` that benchmark windows
    cover, ``items`` the sorted ids of the items they come from.  The
    benchmark is taken in blocks of about ``block_bytes`` of text, each sent
    to all tasks, so it may be of any size.  Null texts have no words; items
    without words match nothing; items with a null id share an empty id, and
    rows of equal id count as one item.  Repeated documents are reported each.
    """
    spark = documents.sparkSession
    text = F.col("text").cast("string")
    rows = documents.select("doc_id", F.xxhash64(text).alias("key"), text.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1

    def search(known):
        def run(batches):
            index = known.value
            for part in slices(batches, "text", SMALL_SLICE_BYTES):
                words = find_words(part.column("text"), ALNUM)
                first, length, item = index.matches(words)
                doc = np.searchsorted(words.offsets, first, "right") - 1
                # A gap after each text keeps its spans apart from the next one's.
                begin, end = covered_spans(first + doc, length, len(words.hashes) + part.num_rows)
                owner = np.searchsorted(words.offsets + np.arange(len(words.offsets)), begin, "right") - 1
                spans = [[] for _ in range(part.num_rows)]
                for d, b, e in zip(owner.tolist(), begin.tolist(), end.tolist()):
                    zero = int(words.offsets[d]) + d
                    spans[d].append({"begin": b - zero, "end": e - zero})
                names = [[] for _ in range(part.num_rows)]
                for d, i in np.unique(np.stack([doc, item], 1), axis=0).tolist():
                    names[d].append(index.items[i])
                span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("key"), pa.array(words.counts), pa.array(spans, span),
                     pa.array([sorted(set(x)) for x in names], pa.list_(pa.string()))],
                    ["doc_id", "key", "n_words", "spans", "items"])
        return run

    found = None
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).toArrow()
        index = PassageIndex.build(block.column("item_id").to_pylist(), block.column("text").combine_chunks())
        part = map_batches(rows, search(spark.sparkContext.broadcast(index)), f"doc_id {kind}, key bigint, n_words bigint, "
                           "spans array<struct<begin:bigint,end:bigint>>, items array<string>")
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        copies = F.array_repeat(F.lit(0), (F.count(F.lit(1)) / blocks).cast("int"))
        found = found.groupBy("doc_id", "key").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            copies.alias("copies")).withColumn("copy", F.explode("copies"))
    return found.select("doc_id", "n_words", "spans", "items")


def covered_words(spans: Column) -> Column:
    """How many words the spans cover; those of different benchmark blocks may overlap."""
    def add(state, span):
        new = F.greatest(F.lit(0), span["end"] - F.greatest(state["reach"], span["begin"]))
        return F.struct((state["covered"] + new).alias("covered"), F.greatest(state["reach"], span["end"]).alias("reach"))

    zero = F.lit(0).cast("bigint")
    return F.aggregate(F.array_sort(spans), F.struct(zero.alias("covered"), zero.alias("reach")), add, lambda s: s["covered"])


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` of every document.

    A document is contaminated when at least one word in ``HIT_SHARE`` comes from benchmark windows.
    """
    found = find_passages(documents, benchmark).withColumn("n_hit", covered_words(F.col("spans")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and which documents hold too much of it."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
