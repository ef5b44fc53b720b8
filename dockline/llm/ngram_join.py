"""Documents whose sets of word n-grams are nearly equal (Jaccard similarity), found exactly.

Two sets that are similar enough share one of their rarest n-grams, so only
documents that meet at such an n-gram, in a *tile*, are compared.  Within a
tile, sizes come first: sets of too different sizes cannot match.  Then
signatures, bitmaps of hashed n-grams, bound the overlap from above by
counting bits that one set has and the other lacks.  What remains is decided
by intersecting the sorted sets.

Large tiles are dealt into blocks of limited size, each compared in a task of
its own.  In two rounds, blocks are drawn at random and share a few members, the
pivots; the likest pairs that connect a block, one less than it has documents,
are decided and join what matches into components.  That work is linear in the
size of a tile.  A last round sets blocks against each other for all pairs that
are still in different components, so that no link between two of them is
missed.  Members of one large component never meet there.  Longer signatures
leave little for the last two rounds.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.batches import map_batches, ship_package
from ..sources.tables import read_table
from .components import components
from .ordering import written
from .words import find_words, mix, slices, text_ngrams

WORDS = 5
PERCENT = 80
CELL_BITS = 19
TILE_ENTRIES = 500_000
PAIR_BLOCK = 250_000
#: Texts are read in slices of this many bytes, which bounds what a worker holds.
SLICE = 1 << 20
#: Members of a tile that are compared in one task.
TILE_BLOCK = 1000
#: Each picks one member of a tile as a pivot: the one whose name is least after an exclusive or.
PIVOT_MASKS = [mix(np.arange(k, k + 4, dtype=np.uint64)).view(np.int64).tolist() for k in (1, 5)]


def cell_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def cell_counts(documents: DataFrame) -> np.ndarray:
    """How many of all documents' n-grams fall into each of ``2 ** CELL_BITS`` cells.

    Tasks add up their own documents, then their tables are added in a tree,
    so the driver gets a few tables of fixed size.
    """
    def count(batches):
        total = np.zeros(1 << CELL_BITS, np.uint32)
        for part in slices(batches, "text", SLICE):
            total += np.bincount(cell_of(shingle_sets(part.column("text"))[0]), minlength=1 << CELL_BITS).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["cells"])

    def add(total, more):
        return more if total is None else total if more is None else total + more

    tables = map_batches(documents.select("text"), count, "cells binary").rdd.map(lambda row: np.frombuffer(row["cells"], np.uint32))
    total = tables.treeAggregate(None, add, add, depth=4)
    return np.zeros(1 << CELL_BITS, np.uint32) if total is None else total


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct n-gram hashes of each text, their offsets)."""
    grams, offsets = text_ngrams(find_words(texts), WORDS)
    sets = [np.unique(grams[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])


def set_names(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit name for each set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)


def binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The values between each pair of offsets as one binary cell."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer((offsets * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def numbers(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """(values, offsets) of a column made by ``binary``."""
    size = np.dtype(kind).itemsize
    at = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4).astype(np.int64)
    return np.frombuffer(column.buffers()[2], kind, int(at[-1] - at[0]) // size, int(at[0])), (at - at[0]) // size


def rare_first(documents: DataFrame, percent: int) -> tuple[DataFrame, int]:
    """(``doc_id, node, n, rare`` of every document, number of n-grams); ``rare`` are the n-grams it can be met by.

    N-grams are ordered by how far their cell exceeds an even filling, then by hash.  Of two sets
    that match, each has a common one among its first ``n - ceil(percent * n)
    + 1``.  The counts only choose the order, so shared cells do no harm.
    """
    counts = cell_counts(documents)
    total = int(counts.sum(dtype=np.int64))
    even = total / len(counts)
    level = np.log2(np.maximum(1, (counts - even) / (4 * (even + 1) ** 0.5))).astype(np.uint8)
    sent = documents.sparkSession.sparkContext.broadcast(level)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def choose(batches):
        for part in slices(batches, "text", SLICE):
            grams, offsets = shingle_sets(part.column("text"))
            sizes = np.diff(offsets)
            text = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort([sent.value[cell_of(grams)], text])
            keep = np.where(sizes > 0, sizes + (-percent * sizes) // 100 + 1, 0)
            chosen = order[np.arange(len(order)) - offsets[text] < keep[text]]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(set_names(grams, offsets)), pa.array(sizes),
                 binary(grams[chosen], np.concatenate([[0], np.cumsum(keep)]))], ["doc_id", "node", "n", "rare"])

    return map_batches(documents, choose, f"doc_id {kind}, node bigint, n bigint, rare binary"), total


def tile_members(profiles: DataFrame, total: int, percent: int) -> DataFrame:
    """``tile, node, n``: sets that share a rare n-gram with another set of fitting size.

    Tiles with the same smallest member are one, named after it, so that a set
    is sent once for all n-grams that it shares with the same others.

    N-grams are dealt to tasks by their upper half and compared by the lower
    one there; two that agree by chance only make a tile larger.
    """
    ranges = np.uint64(max(1, total * (100 - percent) // 100 // TILE_ENTRIES))

    def deal(batches):
        for part in slices(batches, "rare", SLICE):
            grams, offsets = numbers(part.column("rare"), np.uint64)
            row = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            place = ((grams >> np.uint64(32)) * ranges >> np.uint64(32)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            place, row = place[order], row[order]
            # A set's n-grams of one place stand together: its name, size and their number are sent once.
            first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (row[1:] != row[:-1])])[:len(row)])
            found, at = np.unique(place[first], return_index=True)
            groups, entries = np.append(at, len(first)), np.append(first[at], len(row))
            counts = np.diff(np.append(first, len(row)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), binary(grams[order].astype(np.uint32), entries),
                 binary(part.column("node").to_numpy()[row[first]], groups),
                 binary(part.column("n").to_numpy()[row[first]].astype(np.int32), groups), binary(counts.astype(np.int32), groups)],
                ["place", "grams", "nodes", "sizes", "counts"])

    def meet(table):
        grams, nodes, sizes, counts = (
            np.concatenate([numbers(b.column(c), k)[0] for b in table.to_batches()])
            for c, k in (("grams", np.uint32), ("nodes", np.int64), ("sizes", np.int32), ("counts", np.int32)))
        nodes, sizes = np.repeat(nodes, counts), np.repeat(sizes, counts)
        order = np.lexsort([nodes, sizes, grams])
        grams, nodes, sizes = grams[order], nodes[order], sizes[order].astype(np.int64)
        new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (nodes[1:] != nodes[:-1])])
        grams, nodes, sizes = grams[new], nodes[new], sizes[new]
        # A gap in gram or in size ends a tile.
        tile = np.cumsum(np.concatenate([[True], (grams[1:] != grams[:-1]) | (sizes[:-1] * 100 < sizes[1:] * percent)])) - 1
        count = np.bincount(tile)
        names = np.zeros(len(count), np.uint64)
        np.add.at(names, tile, mix(nodes.view(np.uint64)))
        _, first = np.unique(names, return_index=True)
        once = np.zeros(len(count), bool)
        once[first] = True
        keep = (count > 1)[tile] & once[tile]
        # Near copies meet at many n-grams, in tiles that mostly have the same smallest member.
        home = np.minimum.reduceat(nodes, np.flatnonzero(np.diff(tile, prepend=-1)))
        return pa.table({"tile": home[tile][keep], "node": nodes[keep], "n": sizes[keep]})

    distinct = profiles.where("n > 0").select("node", "n", "rare").dropDuplicates(["node"])
    dealt = map_batches(distinct, deal,
                        "place bigint, grams binary, nodes binary, sizes binary, counts binary")
    return dealt.groupBy("place").applyInArrow(meet, "tile bigint, node bigint, n bigint").distinct()


def read_sets(documents: DataFrame, profiles: DataFrame, nodes: DataFrame, column: str, cell) -> DataFrame:
    """``node`` and ``cell(n-grams)`` as binary ``column``, one row for each of the given sets, read again from a document that has it.

    A table of ``2 ** CELL_BITS`` flags tells documents apart where they are
    read, fewer of them the more sets there are.  A task sends a set once
    however many copies it reads, and what several tasks send becomes one row.
    """
    nodes = nodes.distinct()
    chosen = profiles.groupBy("node").agg(F.min(F.xxhash64("doc_id")).alias("id")).join(nodes, "node")
    cells = np.zeros(1 << CELL_BITS, bool)
    filled = chosen.select(F.shiftrightunsigned("id", 64 - CELL_BITS).cast("int").alias("cell")).distinct()
    cells[filled.toArrow().column("cell").to_numpy()] = True
    sent = documents.sparkSession.sparkContext.broadcast(np.packbits(cells))

    def read(batches):
        wanted, done = np.unpackbits(sent.value).astype(bool), set()
        for part in slices(batches, "text", SLICE):
            part = part.filter(pa.array(wanted[cell_of(part.column("id").to_numpy().view(np.uint64))]))
            grams, offsets = shingle_sets(part.column("text"))
            names = set_names(grams, offsets)
            new = [i for i in np.sort(np.unique(names, return_index=True)[1]) if int(names[i]) not in done]
            done.update(names[new].tolist())
            values = [cell(grams[offsets[i]:offsets[i + 1]]) for i in new]
            yield pa.RecordBatch.from_arrays([pa.array(names[new]), pa.array(values, pa.binary())], ["node", column])

    rows = map_batches(documents.select(F.xxhash64("doc_id").alias("id"), "text"), read, f"node bigint, {column} binary")
    return written(rows.join(nodes, "node", "left_semi").groupBy("node").agg(F.any_value(column).alias(column)), column)


def signature(grams: np.ndarray, bits: int = 2) -> bytes:
    """A bitmap of hashed n-grams with at least ``bits`` bits for each; its length is a power of two."""
    width = max(64, 1 << (bits * len(grams) - 1).bit_length()) if len(grams) else 64
    flags = np.zeros(width, bool)
    flags[(grams & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(flags, bitorder="little").tobytes()


def close_pairs(size: np.ndarray, label: np.ndarray, side: np.ndarray, signatures: list[bytes], percent: int):
    """Yield (index, index, likeness) of a block's pairs that differ in label and whose sizes and signatures allow a match.

    Rows of side 0 meet all others, rows of side 1 only those of side 2.
    Rows are sorted by size, so the partners of a row follow it.  Pairs come in blocks of limited size.
    """
    last = np.searchsorted(size, size * 100 // percent, "right")
    counts = last - np.arange(len(size)) - 1
    ends = np.cumsum(counts)
    width = np.array([len(s) // 8 for s in signatures])
    a = 0
    while a < len(size):
        done = ends[a - 1] if a else 0
        b = max(a + 1, int(np.searchsorted(ends, done + PAIR_BLOCK, "right")))
        n = counts[a:b]
        left = np.repeat(np.arange(a, b), n)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
        other = (label[left] != label[right]) & ((side[left] == 0) | (side[left] != side[right]))
        left, right = left[other], right[other]
        narrow = np.minimum(width[left], width[right])
        for w in np.unique(narrow):
            i, j = left[narrow == w], right[narrow == w]
            rows, at = np.unique(np.concatenate([i, j]), return_inverse=True)
            bits = np.stack([np.bitwise_or.reduce(np.frombuffer(signatures[r], np.uint64).reshape(-1, w), 0) for r in rows])
            x, y = bits[at[:len(i)]], bits[at[len(i):]]
            most = np.minimum(size[i] - np.bitwise_count(x & ~y).sum(1), size[j] - np.bitwise_count(y & ~x).sum(1))
            fits = most * (100 + percent) >= percent * (size[i] + size[j])
            yield i[fits], j[fits], most[fits] / (size[i] + size[j])[fits]
        a = b


def spanning_pairs(label: np.ndarray, a: np.ndarray, b: np.ndarray, likeness: np.ndarray) -> np.ndarray:
    """Which of the pairs ``a, b`` form a maximum spanning forest: the likest ones that connect what all of them connect.

    Rows with equal ``label`` count as connected.  Each component takes its
    likest pair to another one, until no pair is left between two components.
    """
    order = np.lexsort([b, a, -likeness])
    a, b = a[order], b[order]
    names, label = np.unique(label, return_inverse=True)
    every, chosen, open_pairs = np.arange(len(names)), [np.zeros(0, np.int64)], np.arange(len(order))
    while True:
        open_pairs = open_pairs[label[a[open_pairs]] != label[b[open_pairs]]]
        if not len(open_pairs):
            return order[np.concatenate(chosen)]
        best = np.full(len(names), len(order))
        for end in (a, b):
            np.minimum.at(best, label[end[open_pairs]], open_pairs)
        joining = np.flatnonzero(best < len(order))
        pair = best[joining]
        chosen.append(np.unique(pair))
        parent = every.copy()
        parent[joining] = label[a[pair]] + label[b[pair]] - joining
        # Two components that chose the same pair point at each other; the lower one stays.
        parent = np.where((parent[parent] == every) & (every < parent), every, parent)
        while (parent[parent] != parent).any():
            parent = parent[parent]
        label = parent[label]


def with_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the component ``label`` of each member; a set without links is its own."""
    return members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))


def as_links(labels: DataFrame) -> DataFrame:
    return labels.select(F.col("node").alias("a"), F.col("label").alias("b"))


def random_blocks(labelled: DataFrame, masks: list[int]) -> DataFrame:
    """``tile, block, side, node, n, label``: tiles of several components in random blocks, each with all pivots of its tile."""
    tiles = labelled.groupBy("tile").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.ceil(F.count(F.lit(1)) / TILE_BLOCK).alias("blocks"),
        F.array(*(F.min(F.col("node").bitwiseXOR(F.lit(m))).bitwiseXOR(F.lit(m)) for m in masks)).alias("pivots"))
    tiles = written(tiles.where("low != high").select("tile", "blocks", "pivots"), "tile-blocks")
    columns = ["tile", "block", F.lit(0).alias("side"), "node", "n", "label"]
    drawn = F.pmod(F.xxhash64("node", F.lit(masks[0])), F.col("blocks"))
    rows = labelled.join(tiles.select("tile", "blocks"), "tile").withColumn("block", drawn).select(*columns)
    pivots = tiles.where("blocks > 1").select("tile", "blocks", F.explode(F.array_distinct("pivots")).alias("node"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return rows.unionByName(pivots.join(labelled, ["tile", "node"]).withColumn("block", every).select(*columns))


def facing_blocks(labelled: DataFrame) -> DataFrame:
    """``tile, block, side, node, n, label``: all members of a tile that are in different components meet in one block.

    A component of more than ``TILE_BLOCK`` members has parts of its own, which
    are never set against each other.  Smaller ones share parts.
    """
    sizes = labelled.groupBy("tile", "label").agg(F.count(F.lit(1)).alias("count"))
    sizes = written(sizes.withColumn("own", F.when(F.col("count") > TILE_BLOCK, F.col("label")).otherwise(0)), "tile-components")
    parts = written(sizes.groupBy("tile", "own").agg(
        F.ceil(F.sum("count") / TILE_BLOCK).alias("parts"), F.count(F.lit(1)).alias("labels")), "tile-parts")
    first = parts.select("tile", F.col("own").alias("x"), F.col("parts").alias("x_parts"), "labels")
    second = parts.select("tile", F.col("own").alias("y"), F.col("parts").alias("y_parts"))
    shared = (F.col("x") == 0) & (F.col("y") == 0)
    pairs = first.join(second, "tile").where((F.col("x") < F.col("y")) | (shared & (F.col("labels") > 1)))
    pairs = pairs.withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("x_parts") - 1)))
    pairs = pairs.withColumn("j", F.explode(F.sequence(F.when(shared, F.col("i")).otherwise(0), F.col("y_parts") - 1)))
    same = shared & (F.col("i") == F.col("j"))
    pairs = written(pairs.select("tile", "x", "i", "y", "j", same.alias("same"), F.monotonically_increasing_id().alias("block")), "facing")
    met = pairs.select("tile", F.col("x").alias("own"), F.col("i").alias("part"), "block", F.when(F.col("same"), 0).otherwise(1).alias("side"))
    met = met.unionByName(pairs.where("NOT same").select(
        "tile", F.col("y").alias("own"), F.col("j").alias("part"), "block", F.lit(2).alias("side")))
    homes = written(sizes.join(parts, ["tile", "own"]).select("tile", "label", "own", "parts"), "homes")
    part = F.pmod(F.when(F.col("own") == 0, F.xxhash64("label")).otherwise(F.xxhash64("node")), F.col("parts"))
    return labelled.join(homes, ["tile", "label"]).withColumn("part", part).join(met, ["tile", "own", "part"]).select(
        "tile", "block", "side", "node", "n", "label")


def candidate_pairs(blocks: DataFrame, signatures: DataFrame, percent: int, spanning: bool) -> DataFrame:
    """``tile, a, b, more``: pairs of sets of a block, in different components, that may match.

    With ``spanning`` only the likest pairs that connect a block are kept, and
    ``more`` marks tiles where that leaves out others.
    """
    rows = blocks.join(signatures, "node")

    def compare(table):
        table = table.take(np.argsort(table.column("n").to_numpy(), kind="stable"))
        node, label = table.column("node").to_numpy(), table.column("label").to_numpy()
        found = close_pairs(table.column("n").to_numpy(), label, table.column("side").to_numpy(),
                            table.column("signature").to_pylist(), percent)
        kept, total = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)), 0
        if spanning:
            for block in found:
                total += len(block[0])
                pairs = [np.concatenate(c) for c in zip(kept, block)]
                likest = spanning_pairs(label, *pairs)
                kept = [c[likest] for c in pairs]
        else:
            kept = [np.concatenate(c) for c in zip(kept, *found)]
        i, j, _ = kept
        low, high = np.minimum(node[i], node[j]), np.maximum(node[i], node[j])
        return pa.table({"tile": np.full(len(low), table.column("tile")[0].as_py()), "a": low, "b": high,
                         "more": np.full(len(low), len(low) < total)})

    return rows.groupBy("tile", "block").applyInArrow(compare, "tile bigint, a bigint, b bigint, more boolean")


def matching(documents: DataFrame, profiles: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sorted sets really overlap enough."""
    pairs = written(pairs.select("a", "b").distinct(), "pairs")
    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node")))
    sets = read_sets(documents, profiles, nodes, "grams", np.ndarray.tobytes)
    left = sets.select(F.col("node").alias("a"), F.col("grams").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("grams").alias("y"))

    def intersect(batches):
        for part in batches:
            keep = []
            for x, y in zip(part.column("x"), part.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both = int((y[at] == x).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return map_batches(pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y"), intersect, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents link when their sets of ``WORDS``-word n-grams have a Jaccard
    similarity of at least ``percent`` per cent; ``component_id`` is the
    smallest id that links lead to.  Fewer words make one n-gram.  A null text
    or one without words has an empty set and links with nothing.  Null ids
    are never the smallest unless alone; repeated rows are reported each.
    """
    ship_package(documents.sparkSession)
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    chosen, total = rare_first(rows, percent)
    profiles = written(chosen, "profiles")
    members = written(tile_members(profiles, total, percent), "tiles")
    signatures = read_sets(rows, profiles, members.select("node"), "signature", signature)
    # Blocks of a tile that has several leave pairs between them open.
    large = written(members.groupBy("tile").count().where(F.col("count") > TILE_BLOCK).select("tile"), "large-tiles")
    blocks = random_blocks(members.withColumn("label", F.col("node")), PIVOT_MASKS[0])
    best = written(candidate_pairs(blocks, signatures, percent, True), "best")
    labels = written(components(matching(rows, profiles, best, percent)), "labels")
    still_open = best.where("more").select("tile").unionByName(large).distinct()
    open_tiles = written(members.join(still_open, "tile", "left_semi"), "open-tiles")
    wide = read_sets(rows, profiles, open_tiles.select("node"), "signature", partial(signature, bits=4))
    blocks = random_blocks(with_labels(open_tiles, labels), PIVOT_MASKS[1])
    best = written(candidate_pairs(blocks, wide, percent, True), "best-between")
    labels = written(components(as_links(labels).unionByName(matching(rows, profiles, best, percent))), "labels-between")
    still_open = best.where("more").select("tile").unionByName(large).distinct()
    rest = written(with_labels(open_tiles.join(still_open, "tile", "left_semi"), labels), "rest")
    more = matching(rows, profiles, candidate_pairs(facing_blocks(rest), wide, percent, False), percent)
    labels = components(as_links(labels).unionByName(more))
    known = profiles.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("low")).join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node"))
    found = known.join(known.groupBy("label").agg(F.min("low").alias("component_id")), "label").select("node", "component_id")
    return profiles.select("doc_id", "node", F.col("n").alias("n_shingles")).join(found, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word sequences."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
