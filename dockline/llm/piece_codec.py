"""Encoding texts into the ids of a sentencepiece BPE model, and ids back into texts.

Every prefix of a text has exactly one last token in its encoding.  An
automaton lists the tokens that end at each place, and the one that stays
apart from the last token of the prefix before it is entered in a table.
The ids are then read from the table backwards, in time linear in the text.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.batches import map_batches
from ..sources.tables import read_table
from .tokens import CACHED_PIECES, PieceEncoder, tokenizer_file
from .words import slices, text_bytes

SPACE_MARK = "▁"
BLOCK = 1 << 18
SLICE = 1 << 20
KNOWN_PAIRS = 500_000
NEVER = float("inf")

codecs.register_error("replace-each-byte", lambda e: ("�", e.start + 1))


def load_model(path: str):
    """The library's processor of a model file; only plain BPE models with bytes for unknown characters are supported."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
    library = SentencePieceProcessor(model_file=path)
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(library.serialized_model_proto())
    normal, kinds = model.normalizer_spec, {p.type for p in model.pieces}
    piece = model.SentencePiece
    if (model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback
            or normal.precompiled_charsmap or not normal.add_dummy_prefix or normal.remove_extra_whitespaces
            or not normal.escape_whitespaces or kinds & {piece.USER_DEFINED, piece.UNUSED}):
        raise ValueError(f"{path} is not a BPE model with byte fallback and unchanged text")
    return library


class PrefixTableEncoder(PieceEncoder):
    """Gives the ids of ``SentencePieceProcessor.encode``.

    Texts are cut where no token can span, mostly before spaces, and each
    distinct part is encoded once and kept.
    """

    def __init__(self, path: str):
        library = load_model(path)
        size = library.get_piece_size()
        self.bytes = {int(library.id_to_piece(i)[1:-1], 16): i for i in range(size) if library.is_byte(i)}
        ordinary = [i for i in range(size) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        texts = [library.id_to_piece(i).replace(SPACE_MARK, " ") for i in ordinary]
        self.rank = {t: -library.get_score(i) for t, i in zip(texts, ordinary) if len(t) > 1}
        letters = sorted(set("".join(texts)) - set(texts))
        self.token_ids = [[i] for i in ordinary] + [self._byte_ids(c) for c in letters]
        self.spans = np.zeros((256, 256), bool)
        self.automaton, self.lengths, self.steps, self.ends = ahocorasick.Automaton(), [], [], []
        for token, text in enumerate(texts + letters):
            parts, steps = self._merge(text)
            self.lengths.append(len(text))
            self.steps.append(steps)
            self.ends.append((text[0], text[-1]))
            raw = np.frombuffer(text.encode(), np.uint8)
            self.spans[raw[:-1], raw[1:]] = True
            if len(parts) == 1:
                self.automaton.add_word(text, token)
        self.automaton.make_automaton()
        self.apart: dict[int, bool] = {}
        self._forget()

    def _byte_ids(self, character: str) -> list[int]:
        return [self.bytes[b] for b in character.encode()]

    def _merge(self, text: str) -> tuple[list[str], list[tuple[float, str, str]]]:
        """(what merging leaves of a token's text, each merge as its rank and the first and last part after it)."""
        parts, steps = list(text), []
        while len(parts) > 1:
            rank, at = min((self.rank.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if rank == NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            steps.append((rank, parts[0], parts[-1]))
        return parts, steps + [(NEVER, parts[0], parts[-1])]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge crosses from one token into the next while both are formed, best rank first."""
        left_steps, right_steps = iter(self.steps[left]), iter(self.steps[right])
        (a, _, next_end), (b, next_start, _) = next(left_steps), next(right_steps)
        end, start = self.ends[left][1], self.ends[right][0]
        while True:
            across = self.rank.get(end + start, NEVER)
            if across < a and across <= b:
                return False
            if a <= b:
                if a == NEVER:
                    return True
                end = next_end
                a, _, next_end = next(left_steps)
            else:
                start = next_start
                b, next_start, _ = next(right_steps)

    def encode_part(self, text: str) -> list[int]:
        """The ids of one part of a text, spaces included."""
        lengths, apart, size = self.lengths, self.apart, len(self.lengths)
        last: list[int | None] = [None] * (len(text) + 1)
        for end, token in self.automaton.iter(text):
            start = end + 1 - lengths[token]
            before = last[start]
            if before is not None:
                pair = before * size + token
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self._stay_apart(before, token)
                if not fits:
                    continue
            last[end + 1] = token
        ids, at = [], len(text)
        while at:
            token = last[at]
            found = self._byte_ids(text[at - 1]) if token is None else self.token_ids[token]
            ids.extend(reversed(found))
            at -= 1 if token is None else lengths[token]
        ids.reverse()
        return ids

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.apart) > KNOWN_PAIRS:
            self.apart.clear()
        encoded = [self.encode_part(p) for p in pieces]
        return np.array([i for ids in encoded for i in ids], np.uint32), np.array([len(ids) for ids in encoded], np.int64)

    def _pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As in the parent class, for texts that the model sees with a space in front."""
        if len(self.keys) > CACHED_PIECES:
            self._forget()
        data, offsets = text_bytes(pc.replace_substring(column, SPACE_MARK, " "))
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], np.uint8(0x20))
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        begin = np.zeros(len(data) + 1, bool)
        for k in range(1, len(data), BLOCK):
            before, here = data[k - 1:min(k + BLOCK, len(data)) - 1], data[k:k + BLOCK]
            begin[k:k + len(here)] = ~self.spans[before, here] & ((here & 0xC0) != 0x80)
        begin[offsets] = True
        starts = np.flatnonzero(begin[:-1])
        ends = np.append(starts[1:], len(data))
        slots = [self._slots(data, starts[k:k + BLOCK], ends[k:k + BLOCK]) for k in range(0, len(starts), BLOCK)]
        return np.concatenate([np.zeros(0, np.int64), *slots]), np.searchsorted(starts, offsets)


class PieceDecoder:
    """Gives the texts of ``SentencePieceProcessor.decode``, for any ids."""

    def __init__(self, path: str):
        library = load_model(path)
        size = library.get_piece_size()

        def surface(i: int) -> bytes:
            if library.is_control(i):
                return b""
            if library.is_byte(i):
                return bytes([int(library.id_to_piece(i)[1:-1], 16)])
            return library.decode([i]).encode() if library.is_unknown(i) else library.id_to_piece(i).replace(SPACE_MARK, " ").encode()

        surfaces = [surface(i) for i in range(size)]
        self.data = np.frombuffer(b"".join(surfaces), np.uint8)
        self.lengths = np.array([len(s) for s in surfaces], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.spaced = np.array([s[:1] == b" " and not (library.is_byte(i) or library.is_unknown(i)) for i, s in enumerate(surfaces)])

    def _bytes(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.data[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of one list of ids; each byte that belongs to no character becomes U+FFFD."""
        silent = self.lengths[ids] == 0
        texts = [b"".join(self._bytes(run[k:k + BLOCK]) for k in range(0, len(run), BLOCK)).decode("utf-8", "replace-each-byte")
                 for run in np.split(ids, np.flatnonzero(silent))]
        first = ids[~silent][:1]
        text = "".join(texts)
        return text[1:] if len(first) and self.spaced[first[0]] else text


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PrefixTableEncoder:
    """The encoder of a model file, kept for the life of the worker process."""
    return PrefixTableEncoder(path)


@lru_cache(maxsize=2)
def piece_decoder(path: str) -> PieceDecoder:
    """The decoder of a model file, kept for the life of the worker process."""
    return PieceDecoder(path)


def encode_batches(batches: Iterator[pa.RecordBatch], model: str, end_id: int | None) -> Iterator[pa.RecordBatch]:
    """``doc_id, ids`` from batches of ``doc_id, text``."""
    encoder = piece_encoder(model)
    for part in slices(batches, "text", SLICE):
        ids, offsets = encoder.encode(part.column("text"), end_id)
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])


def decode_batches(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    """``doc_id, ids, text`` from batches of ``doc_id, ids``."""
    decoder = piece_decoder(model)
    for batch in batches:
        texts = [None if ids.values is None else decoder.decode(ids.values.to_numpy()) for ids in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def texts_of(documents: DataFrame) -> tuple[DataFrame, str]:
    """(``doc_id, text`` of every document, the type of ``doc_id``)."""
    return (documents.select("doc_id", F.col("text").cast("string").alias("text")),
            documents.schema["doc_id"].dataType.simpleString())


def encode_texts(documents: DataFrame, model: str, end_id: int | None = None) -> DataFrame:
    """``doc_id, ids`` of every document, each followed by ``end_id`` if that is given.

    A null or empty text has no ids of its own.  Repeated rows are encoded
    each; other columns are ignored; an empty table gives an empty result.
    """
    rows, kind = texts_of(documents)
    return map_batches(rows, lambda batches: encode_batches(batches, model, end_id), f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, text``: the text of every list of ids; null ids give a null text, no ids an empty one."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return map_batches(encoded.select("doc_id", "ids"), lambda batches: decode_batches(batches, model),
                       f"doc_id {kind}, ids array<int>, text string")


def encode_and_decode(documents: DataFrame, model: str, end_id: int | None = None) -> DataFrame:
    """``decode_ids(encode_texts(...))`` in one pass over the documents, without a second worker for each task."""
    rows, kind = texts_of(documents)
    return map_batches(rows, lambda batches: decode_batches(encode_batches(batches, model, end_id), model),
                       f"doc_id {kind}, ids array<int>, text string")


def round_trip_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number and hash of its ids and the hash of the text they give back, to compare releases of a corpus."""
    decoded = encode_and_decode(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), end_id=2)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
