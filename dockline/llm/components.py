"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.batches import map_batches
from .ordering import written

#: Links that one task joins into components.
TASK_LINKS = 500_000


def lowest_nodes(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node of its component) of the links' nodes, without the smallest nodes themselves."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, low = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while (differ := low[a] != low[b]).any():
        a, b = a[differ], b[differ]
        np.minimum.at(low, np.maximum(low[a], low[b]), np.minimum(low[a], low[b]))
        while (low[low] != low).any():
            low = low[low]
    hangs = low != np.arange(len(nodes))
    return nodes[hangs], nodes[low[hangs]]


def joined_in_tasks(links: DataFrame, tasks: int, task_links: int) -> DataFrame:
    """The components of each task's share of the links, as links from every node to the smallest one."""
    def join(batches):
        held, size = [], 0
        for part in batches:
            for start in range(0, part.num_rows, task_links):
                piece = part.slice(start, task_links)
                held.append([piece.column(c).to_numpy() for c in ("a", "b")])
                size += piece.num_rows
                if size >= task_links:
                    yield as_batch(held)
                    held, size = [], 0
        if held:
            yield as_batch(held)

    def as_batch(held):
        return pa.RecordBatch.from_arrays([pa.array(c) for c in lowest_nodes(*(np.concatenate(c) for c in zip(*held)))], ["a", "b"])

    return map_batches(links.coalesce(tasks), join, "a bigint, b bigint")


def is_settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one lowest node and nothing hangs on any other."""
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("low")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("low")))
    nodes = ends.groupBy("node").agg(F.min("low").alias("least"), F.max("low").alias("most"))
    return nodes.where("least != most").isEmpty()


def components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``node, label`` of every linked node, where the label is the smallest node of its component.

    ``links`` has columns ``a`` and ``b``, both bigint.  Each task joins a
    limited number of links into components.  Where that takes several tasks,
    rounds of two steps bring their components together: each node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    The number of rounds grows with the logarithm of the longest chain, and
    only links are shuffled.  Components found earlier are best given as links
    from node to label.
    """
    edges = written(links.where(F.col("a") != F.col("b")).select("a", "b"), "links")
    while True:
        tasks = max(1, -(-edges.count() // task_links))
        edges = written(joined_in_tasks(edges, tasks, task_links), "joined-links")
        if is_settled(edges):
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where(F.col("b") > F.col("a")).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b")))
        edges = written(small.where(F.col("a") != F.col("b")).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("label"))).distinct()
