"""How much more a text reads like chosen target texts than like the corpus as a whole.

Two bigram models share one vocabulary, one order and one smoothing: one
learns from the target texts, the other from all texts.  The difference of
their losses per word scores a document.  Counts of the larger model are scaled
to the size of the smaller, so that both trust their counts alike.  A
document's own bigrams are left out of the counts that score it; otherwise the
target texts would recognise themselves.

A text is a ring: one boundary stands before its first and after its last word.
Words that make up a certain share of the corpus are sent to every task, as are
all known words while there are few enough.  All others meet their counts in a
join, in which none has more than that share of the rows, so the vocabulary
grows with the corpus.

Texts are scored in slices of several megabytes.  A slice asks for the counts of
its distinct bigrams, range by range, and gets them back in the same order.  So a
bigram costs two or three bytes a slice on its way, however often it occurs
there, and texts themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.batches import map_batches
from ..sources.tables import read_table
from .languages import held_out
from .ordering import StepTables, running_totals, written
from .words import BASE, Words, find_words, slices

#: Words sent to all tasks make up at least one in so many; there can't be more of them than this.
SENT_SHARE = 1 << 20
#: A word in fewer texts counts as unknown.
LEAST_TEXTS = 20
PRIOR_STRENGTH = 1000.0
SMOOTHING = 0.5
BOUNDARY, UNKNOWN = 0, 1
HELD_KEYS = 1 << 21
#: Texts of so many bytes ask for their bigrams together.
ASKING_BYTES = 8 << 20
#: Bigrams are counted in ranges that hold about half as many steps from word to word, and rarely more than this.
RANGE_STEPS = 1 << 22
#: Ids of target texts go to all tasks up to this size; beyond it, they and the texts meet in a shuffle.
SENT_ID_BYTES = 32 << 20


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct keys in order, sums of their rows of values)."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(values[order], first)


def added_up(parts: Iterator[tuple[np.ndarray, np.ndarray]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Sums by key over many parts, held back while they fit so that a task sends a key few times."""
    def batch(keys, values):
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *(pa.array(v) for v in values.T.copy())], names)

    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > HELD_KEYS:
            held = [summed(*(np.concatenate(c) for c in zip(*held)))]
            size = len(held[0][0])
            if size > HELD_KEYS // 2:
                yield batch(*held[0])
                held, size = [], 0
    if held:
        yield batch(*summed(*(np.concatenate(c) for c in zip(*held))))


def count_words(documents: DataFrame) -> DataFrame:
    """``word, n, n_target, texts``: occurrences of each word's hash in all and in target texts, and texts that hold it."""
    def count(batches):
        def parts():
            for part in slices(batches, "text"):
                words = find_words(part.column("text"))
                text = np.repeat(np.arange(part.num_rows), words.counts)
                target = part.column("in_target").to_numpy(zero_copy_only=False)[text]
                order = np.argsort(words.hashes, kind="stable")
                word, text = words.hashes[order], text[order]
                new = np.ones(len(word), np.int64)
                new[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
                yield summed(word, np.stack([np.ones(len(word), np.int64), target[order].astype(np.int64), new], 1))
        yield from added_up(parts(), ["word", "n", "n_target", "texts"])

    counted = map_batches(documents.select("text", "in_target"), count, "word bigint, n bigint, n_target bigint, texts bigint")
    return counted.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", "n_target", "texts")))


def packed(table: np.ndarray) -> bytes:
    """Whole numbers in few bytes: their lowest bytes come first, then the next higher ones, all compressed."""
    return pa.compress(np.ascontiguousarray(table.astype("<i8").reshape(-1).view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def unpacked(data: bytes, rows: int, size: int) -> np.ndarray:
    """The table of ``rows`` times ``size`` numbers that was packed."""
    planes = np.frombuffer(pa.decompress(data, rows * size * 8, "zstd"), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").reshape(rows, size)


@dataclass
class Vocabulary:
    """Frequent words by hash, and how often each word occurs in target texts and in all texts.

    ``rare`` is the table of all other known words, with ids that follow those
    of the frequent ones.  Within a slice of texts, ``more`` are the hashes of
    those that occur there; they stand behind the frequent words, and ``ids``
    tells the id of every place.
    """

    hashes: np.ndarray
    target: np.ndarray
    everything: np.ndarray
    target_total: float
    total: float
    size: int
    rare: DataFrame | None = None
    more: np.ndarray | None = None
    ids: np.ndarray | None = None

    @classmethod
    def choose(cls, documents: DataFrame, least_texts: int) -> Vocabulary:
        tables = StepTables(documents.sparkSession)
        counted = tables.write(count_words(documents), "words")
        sums = [F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("n_target"), F.lit(0))]
        total = counted.agg(*sums).first()
        texts = documents.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).agg(
            F.count(F.lit(1)), F.count_if("in_target")).first()
        known = counted.where(F.col("texts") >= least_texts)
        known_total = known.agg(*sums, F.count(F.lit(1))).first()
        often = F.lit(True) if known_total[2] <= SENT_SHARE else F.col("n") * SENT_SHARE >= total[0]
        frequent = known.where(often).toArrow()
        hashes = frequent.column("word").to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        counts = [np.concatenate([[texts[k], total[k] - known_total[k]], frequent.column(name).to_numpy()[order]]).astype(np.float64)
                  for name, k in (("n_target", 1), ("n", 0))]
        rare = None
        if known_total[2] > len(hashes):
            rest = known.where(~often).select("word", "n", "n_target", F.lit(1).alias("one"))
            numbered = running_totals(rest, ["word"], {"before": "one"})
            rare = written(numbered.select("word", (F.col("before") + len(hashes) + 2).alias("id"), "n", "n_target"), "rare-words")
        tables.delete("words")
        return cls(hashes[order], *counts, float(texts[1] + total[1]), float(texts[0] + total[0]), known_total[2] + 2, rare)

    def within(self, part: pa.RecordBatch) -> Vocabulary:
        """The vocabulary with the rare words of a slice of texts."""
        if "rare" not in part.schema.names or not len(found := part.column("rare").flatten()):
            return self
        word, number, n, n_target = (c.to_numpy() for c in found.flatten())
        more, at = np.unique(word, return_index=True)
        return replace(self, target=np.concatenate([self.target, n_target[at]]), everything=np.concatenate([self.everything, n[at]]),
                       more=more, ids=np.concatenate([np.arange(len(self.target)), number[at]]))

    def found(self) -> pa.StructArray:
        """The rare words of a slice, as ``within`` reads them."""
        frequent = len(self.hashes) + 2
        columns = [np.zeros(0, np.int64)] * 4 if self.more is None else [
            self.more, self.ids[frequent:], self.everything[frequent:].astype(np.int64), self.target[frequent:].astype(np.int64)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["word", "id", "n", "n_target"])

    @property
    def scale(self) -> float:
        """What makes the counts of all texts add up to those of the target texts."""
        return self.target_total / max(1.0, self.total)

    def prior(self, count, total: float):
        """The weight that the frequency of a word has beside bigram counts; ``count`` is a number, an array or a column."""
        return (count + SMOOTHING) * (PRIOR_STRENGTH / (total + SMOOTHING * self.size))

    def priors(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The priors of words in the model of the target texts and in that of all texts."""
        return (self.prior(self.target[places], self.target_total),
                self.prior(self.everything[places] * self.scale, self.total * self.scale))

    def places(self, words: Words) -> np.ndarray:
        """The places of all words, with a boundary behind each text that has any."""
        ids = np.full(len(words.hashes), UNKNOWN, np.int64)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
            ids = np.where(self.hashes[at] == words.hashes, at + 2, UNKNOWN)
        if self.more is not None:
            at = np.minimum(np.searchsorted(self.more, words.hashes.view(np.int64)), len(self.more) - 1)
            ids = np.where(self.more[at] == words.hashes.view(np.int64), at + len(self.hashes) + 2, ids)
        counts = words.counts[words.counts > 0]
        after = np.full(len(ids) + len(counts), BOUNDARY, np.int64)
        after[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
        return after

    @property
    def bits(self) -> int:
        """Keys of bigrams are below two to this power."""
        return (self.size * self.size - 1).bit_length()

    def keys(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """A number for each bigram, one to one; they spread evenly, so that equal ranges hold about as many."""
        if self.ids is not None:
            before, after = self.ids[before], self.ids[after]
        keys, mask = before.astype(np.uint64) * np.uint64(self.size) + after.astype(np.uint64), np.uint64((1 << self.bits) - 1)
        keys = keys * np.uint64(BASE) & mask
        keys ^= keys >> np.uint64((self.bits + 1) // 2)
        return (keys * np.uint64(BASE) & mask).view(np.int64)


def before_each(after: np.ndarray) -> np.ndarray:
    """The place before each of ``Vocabulary.places``."""
    return np.concatenate([np.full(min(1, len(after)), BOUNDARY), after[:-1]])


@dataclass
class Slice:
    """Texts that are scored together, read back from the table of ``losses_by_words``.

    ``row`` is the text of each step from word to word, ``keys`` are the distinct
    bigrams in order, ``at`` tells which of them each step is, and ``after`` the
    place of the second word of each.
    """

    known: Vocabulary
    texts: dict[str, pa.Array]
    row: np.ndarray
    keys: np.ndarray
    at: np.ndarray
    after: np.ndarray

    @classmethod
    def read(cls, part: pa.RecordBatch, vocabulary: Vocabulary) -> Slice:
        found = part.column("texts").flatten()
        texts = dict(zip((field.name for field in found.type), found.flatten()))
        known, n_words = vocabulary.within(part), texts["n_words"].to_numpy()
        after = unpacked(part.column("places")[0].as_py(), 1, int(n_words.sum() + np.count_nonzero(n_words)))[0]
        keys, at = np.unique(known.keys(before_each(after), after), return_inverse=True)
        second = np.zeros(len(keys), np.int64)
        second[at] = after
        return cls(known, texts, np.repeat(np.arange(len(n_words)), n_words + (n_words > 0)), keys, at, second)

    @property
    def in_target(self) -> np.ndarray:
        return self.texts["in_target"].to_numpy(zero_copy_only=False)


def with_rare_words(documents: DataFrame, vocabulary, rare: DataFrame, tables: StepTables) -> DataFrame:
    """The words of slices of texts, with ``rare``, the entries of the rare known words among them.

    ``texts`` has ``doc_id, in_target, n_words`` of each text.  ``others`` and
    ``frequent`` are the hashes of the distinct words; ``at`` packs which of
    them, in this order, each word is.
    """
    def find(batches):
        for part in slices(batches, "text", ASKING_BYTES):
            words = find_words(part.column("text"))
            distinct, at = np.unique(words.hashes, return_inverse=True)
            sent = np.isin(distinct, vocabulary.value.hashes)
            at = np.where(sent, np.count_nonzero(~sent) + np.cumsum(sent), np.cumsum(~sent))[at] - 1
            texts = pa.StructArray.from_arrays([part.column("doc_id"), part.column("in_target"), pa.array(words.counts.astype(np.int64))],
                                               ["doc_id", "in_target", "n_words"])
            yield pa.RecordBatch.from_arrays(
                [*(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
                   for x in (texts, pa.array(distinct[~sent].view(np.int64)), pa.array(distinct[sent].view(np.int64)))),
                 pa.array([packed(at)], pa.binary())], ["texts", "others", "frequent", "at"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    found = map_batches(documents, find, f"texts array<struct<doc_id:{kind},in_target:boolean,n_words:bigint>>, others array<bigint>, "
                        "frequent array<bigint>, at binary").withColumn("slice", F.monotonically_increasing_id())
    found = tables.write(found, "texts", compression="zstd")
    entries = found.select("slice", F.explode("others").alias("word")).join(rare, "word").groupBy("slice").agg(
        F.collect_list(F.struct("word", "id", "n", "n_target")).alias("rare"))
    return found.join(entries, "slice", "left").drop("slice")


def words_of_texts(batches, vocabulary: Vocabulary):
    """(ids of documents, whether they are target texts, words, vocabulary) of each slice of texts."""
    for part in slices(batches, "text", ASKING_BYTES):
        yield part.column("doc_id"), part.column("in_target"), find_words(part.column("text")), vocabulary


def words_of_slices(batches, vocabulary: Vocabulary):
    """The same from the rows of ``with_rare_words``."""
    for batch in batches:
        for i in range(batch.num_rows):
            part = batch.slice(i, 1)
            doc_id, in_target, n_words = part.column("texts").flatten().flatten()
            offsets = np.concatenate([[0], np.cumsum(n_words.to_numpy())])
            distinct = np.concatenate([part.column(c).flatten().to_numpy() for c in ("others", "frequent")]).view(np.uint64)
            hashes = distinct[unpacked(part.column("at")[0].as_py(), 1, int(offsets[-1]))[0]]
            yield doc_id, in_target, Words(hashes, offsets[:0], offsets[:0], offsets), vocabulary.within(part)


def losses_by_words(rows: DataFrame, kind: str, read, vocabulary) -> DataFrame:
    """One row per slice of texts: what the frequencies of their words alone tell, and the words to look at their bigrams.

    ``texts`` has ``doc_id, in_target, n_words, target_log, corpus_log`` of each
    text, ``places`` their packed places in the vocabulary and ``rare`` the rare
    words among them.  ``read`` finds the words in ``rows``; ``kind`` is the type
    of ``doc_id``.
    """
    def weigh(batches):
        for doc_id, in_target, words, known in read(batches, vocabulary.value):
            after = known.places(words)
            before, row = before_each(after), np.repeat(np.arange(len(doc_id)), words.counts + (words.counts > 0))
            _, at, n = np.unique(row << 32 | before, return_inverse=True, return_counts=True)
            own, priors = n[at], known.priors(after)
            own_target = own * in_target.to_numpy(zero_copy_only=False)[row]
            logs = (np.log(priors[0]) - np.log(known.target[before] - own_target + PRIOR_STRENGTH),
                    np.log(priors[1]) - np.log((known.everything[before] - own) * known.scale + PRIOR_STRENGTH))
            texts = pa.StructArray.from_arrays(
                [doc_id, in_target, pa.array(words.counts.astype(np.int64)),
                 *(pa.array(np.bincount(row, x, len(doc_id)).astype(np.float64)) for x in logs)],
                ["doc_id", "in_target", "n_words", "target_log", "corpus_log"])
            rare = known.found()
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), pa.array([packed(after)], pa.binary()),
                 pa.ListArray.from_arrays(pa.array([0, len(rare)], pa.int32()), rare)], ["texts", "places", "rare"])

    return map_batches(rows, weigh, f"texts array<struct<doc_id:{kind},in_target:boolean,n_words:bigint,target_log:double,"
                       "corpus_log:double>>, places binary, rare array<struct<word:bigint,id:bigint,n:bigint,n_target:bigint>>"
                       ).withColumn("slice", F.monotonically_increasing_id())


def count_bigrams(begun: DataFrame, vocabulary) -> DataFrame:
    """``slice, range, size, counts``: how often the bigrams of each slice occur in all texts and in target texts.

    ``counts`` packs both numbers for the distinct bigrams of the slice within a
    range of keys, in the order of their keys.
    """
    bits = vocabulary.value.bits
    range_bits = min(bits, int(vocabulary.value.total // RANGE_STEPS).bit_length())
    limits = np.arange((1 << range_bits) + 1, dtype=np.int64) << (bits - range_bits)
    schema = "slice bigint, range bigint, size bigint, counts binary"

    def ask(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                part = Slice.read(batch.slice(i, 1), vocabulary.value)
                n = np.bincount(part.at, minlength=len(part.keys))
                n_target = np.bincount(part.at, part.in_target[part.row], len(part.keys))
                ends = np.searchsorted(part.keys, limits)
                filled = np.flatnonzero(np.diff(ends))
                counts = [packed(np.stack([np.diff(part.keys[a:b], prepend=0), n[a:b], n_target[a:b]]))
                          for a, b in zip(ends[filled], ends[filled + 1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(filled), batch.column("slice")[i].as_py(), np.int64)), pa.array(filled),
                     pa.array(np.diff(ends)[filled]), pa.array(counts, pa.binary())], ["slice", "range", "size", "counts"])

    def add_up(asked):
        sizes = asked.column("size").to_numpy()
        parts = [unpacked(c.as_py(), 3, n) for c, n in zip(asked.column("counts"), sizes)]
        keys, at = np.unique(np.concatenate([np.cumsum(p[0]) for p in parts]), return_inverse=True)
        totals = np.stack([np.bincount(at, np.concatenate([p[k] for p in parts]), len(keys)) for k in (1, 2)])
        ends = np.cumsum(sizes)
        counts = [packed(totals[:, at[end - n:end]]) for end, n in zip(ends, sizes)]
        return asked.set_column(asked.column_names.index("counts"), "counts", pa.array(counts, pa.binary()))

    return map_batches(begun, ask, schema).groupBy("range").applyInArrow(add_up, schema)


def compare_losses(documents: DataFrame, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """``doc_id, in_target, n_words, target_loss, corpus_loss, score`` of every document.

    The boolean column ``in_target`` of ``documents`` marks the target texts;
    null means no.  Losses are in nats per word, the end of the text included;
    ``score`` is ``corpus_loss - target_loss``, higher for texts closer to the
    target.  Texts that are null or have no word get losses and a score of 0.
    Without any target text all scores are 0.  Repeated rows are scored each,
    and count as different texts.
    """
    spark = documents.sparkSession
    tables = StepTables(spark)
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"),
                            F.coalesce("in_target", F.lit(False)).alias("in_target"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    chosen = Vocabulary.choose(rows, least_texts)
    rare, vocabulary = chosen.rare, spark.sparkContext.broadcast(replace(chosen, rare=None))
    if rare is not None:
        rows = with_rare_words(rows, vocabulary, rare, tables)
    read = words_of_texts if rare is None else words_of_slices
    begun = written(losses_by_words(rows, kind, read, vocabulary), "losses", compression="zstd")
    tables.delete("texts")
    bigrams = written(count_bigrams(begun, vocabulary), "bigrams")

    def score(texts, counted):
        part = Slice.read(texts.combine_chunks().to_batches()[0], vocabulary.value)
        counted = counted.sort_by("range")
        n, n_target = np.concatenate([np.zeros((2, 0), np.int64), *(
            unpacked(c.as_py(), 2, size.as_py()) for c, size in zip(counted.column("counts"), counted.column("size")))], 1)
        # The distinct bigrams of each text, and how often it has them.
        steps, own = np.unique(part.row << 32 | part.at, return_counts=True)
        row, at = steps >> 32, steps & ((1 << 32) - 1)
        priors = part.known.priors(part.after)
        more = {"target": np.log1p((n_target[at] - own * part.in_target[row]) / priors[0][at]),
                "corpus": np.log1p((n[at] - own) * part.known.scale / priors[1][at])}
        n_words = part.texts["n_words"].to_numpy()
        target, corpus = (
            np.where(n_words > 0, -(part.texts[f"{k}_log"].to_numpy() + np.bincount(row, own * x, len(n_words))) / (n_words + 1), 0.0)
            for k, x in more.items())
        return pa.table([part.texts["doc_id"], part.texts["in_target"], n_words, target, corpus, corpus - target], names)

    names = ["doc_id", "in_target", "n_words", "target_loss", "corpus_loss", "score"]
    return begun.groupBy("slice").cogroup(bigrams.groupBy("slice")).applyInArrow(
        score, f"doc_id {kind}, in_target boolean, n_words bigint, target_loss double, corpus_loss double, score double")


def likeness_to_good_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare every document with those labelled good: adds ``held_out`` to the result of ``compare_losses``.

    Documents that are held out are never target texts, nor are those whose labels disagree.
    """
    good = labels.where(F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.min("quality").alias("least"))
    good = written(good.where("least = 1").select("doc_id", F.lit(True).alias("in_target")), "target")
    size = good.agg(F.sum(F.octet_length(F.col("doc_id").cast("string")) + 16)).first()[0] or 0
    texts = documents.select("doc_id", "text")
    if size <= SENT_ID_BYTES:
        marked = texts.join(F.broadcast(good), "doc_id", "left")
    else:
        marked = written(texts.join(good, "doc_id", "left"), "marked", compression="zstd")
    return compare_losses(marked).withColumn("held_out", held_out())


def document_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more every document reads like well-written texts than like the corpus."""
    return likeness_to_good_texts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
