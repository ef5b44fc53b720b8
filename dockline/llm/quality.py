"""Text quality from a small convolutional network over bytes.

A text is read as overlapping chunks that cover all of it.  Learned filters
slide over the bytes of each chunk, the strongest response of each filter
stands for the chunk, and the mean and the maximum over the chunks give one
probability.  Training and scoring are numpy; no filter sees anything but the
text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.batches import map_batches
from ..sources.tables import read_table
from .languages import held_out
from .words import slices, text_bytes

WIDTH = 8
FILTERS = 24
HIDDEN = 16
CHUNK = 512
PADDING = 256
#: At most so many labelled documents, each of at most so many bytes, are used to fit the network.
TRAIN_DOCUMENTS = 4000
TRAIN_BYTES = 1 << 17
STEPS = 1500
BATCH = 32
RATE = 0.003
GOOD = 0.7


def chunk_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(chunks as rows of byte values, chunk offset of each text); chunks overlap by one filter width less one."""
    stride = CHUNK - WIDTH + 1
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-(sizes - WIDTH + 1) // stride))
    at = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(sizes)), counts)
    begin = offsets[text] + (np.arange(at[-1]) - at[text]) * stride
    place = begin[:, None] + np.arange(CHUNK)
    padded = np.append(data, 0).astype(np.uint16)
    return np.where(place < offsets[text + 1][:, None], padded[np.minimum(place, len(data))], PADDING).astype(np.uint16), at


@dataclass
class ByteNetwork:
    """The weights: filters by (place, byte, filter), then two dense layers over the pooled responses."""

    filters: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    last: np.ndarray
    last_bias: np.ndarray

    @classmethod
    def start(cls, seed: int = 7) -> ByteNetwork:
        r = np.random.default_rng(seed)
        filters = r.normal(0, 0.1, (WIDTH, PADDING + 1, FILTERS)).astype(np.float32)
        filters[:, PADDING] = 0
        return cls(filters, np.zeros(FILTERS, np.float32), r.normal(0, 0.2, (2 * FILTERS, HIDDEN)).astype(np.float32),
                   np.zeros(HIDDEN, np.float32), r.normal(0, 0.2, HIDDEN).astype(np.float32), np.zeros(1, np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.dense, self.dense_bias, self.last, self.last_bias]

    def responses(self, chunks: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """The strongest response of each filter in each chunk, and where it is."""
        out = np.empty((len(chunks), FILTERS), np.float32)
        where = np.empty((len(chunks), FILTERS), np.int32) if places else None
        for a in range(0, len(chunks), 64):
            part = chunks[a:a + 64]
            n = CHUNK - WIDTH + 1
            total = np.take(self.filters[0], part[:, :n], axis=0)
            for k in range(1, WIDTH):
                total += np.take(self.filters[k], part[:, k:k + n], axis=0)
            if places:
                where[a:a + 64] = total.argmax(1)
            out[a:a + 64] = total.max(1)
        return np.maximum(out + self.bias, 0), where

    def combine(self, pooled: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(features, hidden layer, probability) of each text from its chunks' responses."""
        mean = np.add.reduceat(pooled, at[:-1]) / np.diff(at)[:, None]
        features = np.concatenate([mean, np.maximum.reduceat(pooled, at[:-1])], 1)
        hidden = np.tanh(features @ self.dense + self.dense_bias)
        return features, hidden, 1 / (1 + np.exp(-(hidden @ self.last + self.last_bias)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of good quality of each text."""
        data, offsets = text_bytes(texts)
        chunks, at = chunk_bytes(data, offsets)
        return self.combine(self.responses(chunks)[0], at)[2].astype(np.float64)

    def gradients(self, chunks: np.ndarray, at: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss; of each chunk only the strongest places matter."""
        pooled, where = self.responses(chunks, places=True)
        features, hidden, p = self.combine(pooled, at)
        error = (p - target) / len(target)
        inner = error[:, None] * self.last * (1 - hidden ** 2)
        spread = inner @ self.dense.T
        text = np.repeat(np.arange(len(target)), np.diff(at))
        back = spread[text, :FILTERS] / np.diff(at)[text][:, None]
        strongest = (pooled == features[text, FILTERS:]).astype(float)
        strongest /= np.add.reduceat(strongest, at[:-1])[text]
        back = (back + spread[text, FILTERS:] * strongest) * (pooled > 0)
        filters = np.empty_like(self.filters)
        lane = np.arange(FILTERS)
        for k in range(WIDTH):
            cell = np.take_along_axis(chunks, where + k, 1).astype(np.int64) * FILTERS + lane
            filters[k] = np.bincount(cell.ravel(), back.ravel(), (PADDING + 1) * FILTERS).reshape(-1, FILTERS)
        filters[:, PADDING] = 0
        return [filters, back.sum(0), features.T @ inner, inner.sum(0), hidden.T @ error, error.sum(keepdims=True)]

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> ByteNetwork:
        """Fit by Adam on random batches; without both labels the share of good texts is all there is to learn."""
        network, r = cls.start(seed), np.random.default_rng(seed)
        if len(labels) == 0 or labels.min() == labels.max():
            network.last[:] = 0
            network.last_bias[:] = 0 if not len(labels) else 4 * labels[0] - 2
            return network
        data, offsets = text_bytes(texts)
        chunks, at = chunk_bytes(data, offsets)
        weights = network.parts()
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            chosen = r.integers(0, len(labels), BATCH)
            counts = np.diff(at)[chosen]
            rows = np.concatenate([np.arange(at[i], at[i + 1]) for i in chosen])
            found = network.gradients(chunks[rows], np.concatenate([[0], np.cumsum(counts)]), labels[chosen])
            rate = RATE * min(1, 2 * (1 - step / (steps + 1)))
            for w, g, m, v in zip(weights, found, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        return network


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_DOCUMENTS) -> ByteNetwork:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their ids."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("quality").cast("double").alias("quality")).dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.where(F.octet_length("text") <= TRAIN_BYTES).select("doc_id", "text")
    # As many rows as the sample has.
    sample = texts.join(F.broadcast(chosen), "doc_id").select("text", "quality").toArrow()
    return ByteNetwork.fit(sample.column("text").combine_chunks(), sample.column("quality").to_numpy())


def score_quality(documents: DataFrame, network: ByteNetwork, good: float = GOOD) -> DataFrame:
    """``doc_id, score, predicted`` of every document; a null text is scored as an empty one, repeated rows each."""
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    sent = documents.sparkSession.sparkContext.broadcast(network)

    def score(batches):
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sent.value.score(part.column("text")))],
                                             ["doc_id", "score"])

    scored = map_batches(rows, score, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= good).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones that are not held out."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = score_quality(documents, fit_quality(documents, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
