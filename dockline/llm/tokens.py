"""Exact token ids of whole texts, encoding every distinct piece of text once per worker.

Byte-pair tokenizers never join text across certain places, such as the gap
before a word.  Texts are cut there into short pieces, so a text of any
length is encoded in bounded steps, and a piece seen before costs a table
lookup instead of another run of merges.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from .words import SPACE, byte_class, span_hashes, text_bytes

CACHED_PIECES = 2_000_000
DIRECT_BITS = 20
LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))
VISIBLE = byte_class((0x21, 0x7E))
#: Marks that end a run of letters in every supported split pattern: no apostrophe (contractions) and no < | > (special tokens).
MARK = byte_class(*((ord(c), ord(c)) for c in "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"))


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin: each text, white space after a visible ASCII character, a mark after an ASCII letter."""
    begin = np.zeros(len(data) + 1, bool)
    begin[offsets] = True
    begin = begin[:-1]
    before, here = data[:-1], data[1:]
    begin[1:] |= (SPACE[here] & VISIBLE[before]) | (MARK[here] & LETTER[before])
    return np.flatnonzero(begin)


class PieceEncoder:
    """Encodes texts with a ``tokenizers`` JSON file whose pre-tokenizer splits at white space and marks.

    The ids equal ``Tokenizer.encode(text, add_special_tokens=False).ids``;
    special strings inside texts become their special tokens, as the library
    does by default.  At most ``CACHED_PIECES`` distinct pieces are kept; the
    table is then started anew.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.separator, self.mark = next(((i, s) for i, s in special.items() if s and not s.isspace()), (None, None))
        self.special = [s for s in special.values() if s]
        self._forget()

    def _forget(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.starts = np.zeros(1 << 18, np.int64)
        self.used = 0
        self.direct_key = np.zeros(1 << DIRECT_BITS, np.uint64)
        self.direct_slot = np.full(1 << DIRECT_BITS, -1, np.int32)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all pieces, number of ids of each); many pieces go in one call, parted by a special token."""
        if self.separator is None or any(s in "\0".join(pieces) for s in self.special):
            got = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
            return np.array([i for e in got for i in e.ids], np.uint32), np.array([len(e) for e in got], np.int64)
        joined = [self.mark.join(pieces[i:i + 256]) + self.mark for i in range(0, len(pieces), 256)]
        got = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in got])
        ends = np.flatnonzero(ids == self.separator)
        return ids[ids != self.separator], np.diff(ends, prepend=-1) - 1

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces, given in order of their hashes, and add them to the table."""
        size = len(self.keys)
        for k in range(0, len(pieces), 16384):
            ids, counts = self._encode(pieces[k:k + 16384])
            first, n = size + k, len(counts)
            while self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            while first + n + 1 > len(self.starts):
                self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.ids[self.used:self.used + len(ids)] = ids
            self.starts[first + 1:first + n + 1] = self.used + np.cumsum(counts)
            self.used += len(ids)
        at = np.searchsorted(self.keys, hashes)
        self.keys = np.insert(self.keys, at, hashes)
        self.slots = np.insert(self.slots, at, np.arange(size, size + len(hashes), dtype=np.int32))

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The table entry of each hash, or -1."""
        if not len(self.keys):
            return np.full(len(hashes), -1, np.int64)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.slots[at], -1).astype(np.int64)

    def _slots(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The table entry of each piece; unknown pieces are encoded first."""
        hashes = span_hashes(data, starts, ends)
        low = np.uint64((1 << DIRECT_BITS) - 1)
        cell = (hashes & low).astype(np.int64)
        slots = np.where(self.direct_key[cell] == hashes, self.direct_slot[cell], -1).astype(np.int64)
        rest = np.flatnonzero(slots < 0)
        if len(rest):
            distinct, first, where = np.unique(hashes[rest], return_index=True, return_inverse=True)
            new = np.flatnonzero(self._find(distinct) < 0)
            if len(new):
                a, b = starts[rest[first[new]]].tolist(), ends[rest[first[new]]].tolist()
                raw = data.tobytes()
                self._learn(distinct[new], [raw[i:j].decode("utf-8", "replace") for i, j in zip(a, b)])
            found = self._find(distinct)
            slots[rest] = found[where]
            at = (distinct & low).astype(np.int64)
            free = self.direct_slot[at] < 0
            self.direct_key[at[free]], self.direct_slot[at[free]] = distinct[free], found[free]
        return slots

    def _pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(table entry of each piece, piece offset of each text)."""
        if len(self.keys) > CACHED_PIECES:
            self._forget()
        data, offsets = text_bytes(column)
        starts = piece_starts(data, offsets)
        return self._slots(data, starts, np.append(starts[1:], len(data))), np.searchsorted(starts, offsets)

    def count(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        slots, at = self._pieces(column)
        sums = np.concatenate([[0], np.cumsum(self.starts[slots + 1] - self.starts[slots])])
        return np.diff(sums[at])

    def encode(self, column: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts as uint32, id offset of each text and the end), with ``end_id`` after each text."""
        slots, at = self._pieces(column)
        lengths = self.starts[slots + 1] - self.starts[slots]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(self.starts[slots] - sums[:-1], lengths) + np.arange(sums[-1])
        ids, offsets = self.ids[source], sums[at]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], np.uint32(end_id)), offsets + np.arange(len(offsets))


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file, kept for the life of the worker process."""
    return PieceEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
