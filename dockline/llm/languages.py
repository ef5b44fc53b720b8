"""The language of texts, and of the spans within texts that mix several.

Each word gets a score for every language from its letters' trigrams and
from the word as a whole, counted over all labelled documents.  The script of
a word narrows the candidates first.  A Viterbi pass then finds the best
sequence of languages, where every change of language has a price, so single
odd words do not break a span.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.batches import map_batches
from ..sources.tables import read_table
from .words import SMALL_SLICE_BYTES, mix, runs, slices, text_bytes

UNKNOWN = "und"
TABLE_BITS = 15
SWITCH_PRICE = 12.0
FOREIGN_SCRIPT = 30.0
SCRIPT_SHARE = 0.01
SMOOTHING = 0.5
#: First code point of each range of letters and the script it belongs to.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "Latin"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xF900, "Han"),
    (0xFB50, "Arabic"), (0xFF00, "Latin"), (0x20000, "Han")]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
FEATURES = (2 << TABLE_BITS) + len(SCRIPT_NAMES)


@lru_cache(maxsize=1)
def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower-case letter or 0 for anything else, and its script."""
    folded = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if chr(code).isalpha():
            low = chr(code).lower()
            folded[code] = ord(low) if len(low) == 1 else code
    starts = np.array([s for s, _ in SCRIPTS])
    script = np.array([SCRIPT_NAMES.index(n) for _, n in SCRIPTS], np.uint8)
    return folded, script[np.searchsorted(starts, np.arange(0x110000), "right") - 1]


def characters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(code points of all texts, offset of each text and the end)."""
    data, offsets = text_bytes(column)
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    if at[-1] != len(codes):  # bytes that are not UTF-8 change the count
        texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        at = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    return codes, at.astype(np.int64)


@dataclass
class LetterRuns:
    """Words as runs of letters: table cells of their letters' trigrams and of the words, and their scripts."""

    trigrams: np.ndarray
    first: np.ndarray
    cells: np.ndarray
    scripts: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def letter_runs(column: pa.Array) -> LetterRuns:
    folded, script = letter_tables()
    codes, at = characters(column)
    letters = folded[codes].astype(np.uint64)
    starts, ends, offsets = runs(letters > 0, at)
    before, after = np.concatenate([[0], letters[:-1]]), np.concatenate([letters[1:], [0]])
    before[starts] = 0
    after[ends - 1] = 0
    inside = np.flatnonzero(letters)
    grams = mix((before[inside].astype(np.uint64) << np.uint64(42)) | (letters[inside] << np.uint64(21))
                | after[inside].astype(np.uint64))
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    whole = mix(np.add.reduceat(grams, first)) if len(first) else np.zeros(0, np.uint64)
    low = np.uint64((1 << TABLE_BITS) - 1)
    return LetterRuns((grams & low).astype(np.int64), first, (whole & low).astype(np.int64) + (1 << TABLE_BITS),
                      script[codes[starts]].astype(np.int64), lengths, starts, offsets)


def count_features(labelled: DataFrame) -> DataFrame:
    """``lang, feature, n`` over all rows of ``lang, text``; each task adds up its own rows first."""
    def count(batches):
        held: dict[str, np.ndarray] = {}

        def rows():
            for lang, counts in held.items():
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()),
                                                  pa.array(counts[at])], ["lang", "feature", "n"])
            held.clear()

        for part in slices(batches, "text", SMALL_SLICE_BYTES):
            found = letter_runs(part.column("text"))
            langs = part.column("lang").dictionary_encode()
            word_lang = np.repeat(langs.indices.to_numpy(), np.diff(found.offsets))
            letter_lang = np.repeat(word_lang, found.lengths)
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                own = word_lang == i
                held[lang] = held.get(lang, 0) + (
                    np.bincount(found.trigrams[letter_lang == i], minlength=FEATURES)
                    + np.bincount(found.cells[own], minlength=FEATURES)
                    + np.bincount(found.scripts[own] + (2 << TABLE_BITS), minlength=FEATURES))
            if len(held) > 64:
                yield from rows()
        yield from rows()

    counted = map_batches(labelled.select("lang", "text"), count, "lang string, feature int, n bigint")
    return counted.groupBy("lang", "feature").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Log probabilities of features by language, and the scripts each language uses."""

    languages: list[str]
    logs: np.ndarray
    uses: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame) -> LanguageModel:
        """Learn from all rows of ``lang, text``; the driver gets one fixed table for each language."""
        counted = count_features(labelled).toArrow()
        names = counted.column("lang").combine_chunks().dictionary_encode()
        order = np.argsort(np.array(names.dictionary.to_pylist(), object))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        counts = np.zeros((len(order), FEATURES))
        counts[rank[names.indices.to_numpy()], counted.column("feature").to_numpy()] = counted.column("n").to_numpy()
        size = 1 << TABLE_BITS
        logs = [np.log((c + SMOOTHING) / (c.sum(1, keepdims=True) + SMOOTHING * size))
                for c in (counts[:, :size], counts[:, size:2 * size])]
        script = counts[:, 2 * size:]
        uses = script >= SCRIPT_SHARE * np.maximum(1, script.sum(1, keepdims=True))
        return cls([names.dictionary[int(i)].as_py() for i in order], np.concatenate(logs, 1).astype(np.float32), uses)

    def word_scores(self, found: LetterRuns) -> np.ndarray:
        """A row for each word with its score in every language."""
        scores = np.empty((len(found.first), len(self.languages)), np.float32)
        candidates = self.uses | ~self.uses.any(0)
        for i, logs in enumerate(self.logs):
            scores[:, i] = np.add.reduceat(logs[found.trigrams], found.first) + logs[found.cells]
            scores[:, i] -= np.where(candidates[i][found.scripts], 0, FOREIGN_SCRIPT * found.lengths)
        return scores


def best_labels(scores: np.ndarray, offsets: np.ndarray, price: float = SWITCH_PRICE) -> np.ndarray:
    """The label of each word on its text's best path, where every change of label costs ``price``.

    All texts advance together, one word at a time, longest texts first.
    """
    counts = np.diff(offsets)
    order = np.argsort(-counts, kind="stable")
    first, falling = offsets[:-1][order], -counts[order]
    steps = int(counts.max(initial=0))
    active = np.searchsorted(falling, -np.arange(steps), "left")
    value = np.zeros((len(counts), scores.shape[1]), np.float32)
    stays = np.empty(scores.shape, bool)
    leader = np.empty(len(scores), np.int16)
    for t in range(steps):
        row, now = first[:active[t]] + t, value[:active[t]]
        top = now.argmax(1)
        jump = now[np.arange(len(now)), top][:, None] - price
        leader[row], stays[row] = top, now >= jump
        value[:active[t]] = np.maximum(now, jump) + scores[row]
        if t % 256 == 0:
            value -= value.max(1, keepdims=True)
    labels = np.empty(len(scores), np.int16)
    state = value.argmax(1)
    for t in range(steps - 1, -1, -1):
        row, now = first[:active[t]] + t, state[:active[t]]
        labels[row] = now
        state[:active[t]] = np.where(stays[row, now], now, leader[row])
    return labels


def label_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` of every document.

    ``spans`` are ``{begin, end, lang}`` in characters, from the first to the
    last letter of each stretch of one language; ``lang_pred`` is the language
    with the most letters and ``score`` its share of them.  A text that is null
    or has no letter gets ``und``, score 0 and no spans, as does every text
    when nothing was learned.  Repeated rows are labelled each.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def label(batches):
        known = sent.value
        size = len(known.languages)
        for part in slices(batches, "text", SMALL_SLICE_BYTES):
            found, n = letter_runs(part.column("text")), part.num_rows
            names, share, spans = [UNKNOWN] * n, np.zeros(n), [[] for _ in range(n)]
            if size and len(found.first):
                labels = best_labels(known.word_scores(found), found.offsets)
                doc = np.repeat(np.arange(n), np.diff(found.offsets))
                letters = np.bincount(doc * size + labels, found.lengths, n * size).reshape(n, size)
                total, top = letters.sum(1), letters.argmax(1)
                share = np.where(total > 0, letters.max(1) / np.maximum(total, 1), 0.0)
                names = [known.languages[i] if t else UNKNOWN for i, t in zip(top, total)]
                new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (labels[1:] != labels[:-1])]))
                last = np.append(new[1:], len(doc)) - 1
                zero = characters(part.column("text"))[1][doc[new]]
                ends = found.starts[last] + found.lengths[last] - zero
                for d, a, b, k in zip(doc[new].tolist(), (found.starts[new] - zero).tolist(), ends.tolist(), labels[new].tolist()):
                    spans[d].append({"begin": a, "end": b, "lang": known.languages[k]})
            kinds = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names, pa.string()), pa.array(share, pa.float64()), pa.array(spans, kinds)],
                ["doc_id", "lang_pred", "score", "spans"])

    return map_batches(rows, label, f"doc_id {kind}, lang_pred string, score double, "
                                    "spans array<struct<begin:bigint,end:bigint,lang:string>>")


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in four, by its id, is kept out of what models learn; a null id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predict_languages(documents: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out, then label all: adds ``held_out`` to the result."""
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    return label_languages(documents, LanguageModel.fit(labelled)).withColumn("held_out", held_out())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document and its share of the letters."""
    return predict_languages(read_table(spark, tables_dir, "documents")).select("doc_id", "held_out", "lang_pred", "score")
