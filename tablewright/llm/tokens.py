"""Token ids of whole columns of texts, with each distinct piece of text encoded once.

Natural text repeats its words, and a byte-pair tokenizer treats what lies
between two certain boundaries alone. So texts are cut where no token can
reach across, equal pieces are found by their hashes, and the tokenizers
library only sees pieces that this worker has not met before.

A cut is certain before white space that follows a letter, digit or mark, and
before an ASCII mark other than an apostrophe that follows a letter or digit.
This holds for tokenizers that split texts into runs of letters, digits, marks
and white space, with at most one blank before a run.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tablewright.llm.words import blocks, byte_hashes, spread, text_bytes

KEPT_PIECES = 1_000_000

_ASCII = [chr(b) if b < 128 else "" for b in range(256)]
_SPACE = np.array([c != "" and c in " \t\n\v\f\r" for c in _ASCII])
_WORD = np.array([c.isalnum() for c in _ASCII])
_MARK = np.array([c.isprintable() and not c.isalnum() and c not in "' " for c in _ASCII]) & (np.arange(256) < 128)
_MARK[0] = False


def piece_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of some texts begin; every text that isn't empty begins one."""
    letter = _WORD[data]
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # accented Latin letters
    solid = letter | _MARK[data] | (data == 0x27)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _SPACE[data[1:]] & solid[:-1] | _MARK[data[1:]] & letter[:-1]
    cut[text_offsets] = True
    return np.flatnonzero(cut[:-1])


class PieceEncoder:
    """Encodes texts with a tokenizer file, and remembers the ids of pieces.

    ``fold_case`` says that the tokenizer ignores case, so that pieces which
    differ in the case of A-Z only are encoded once.
    """

    def __init__(self, path: str, fold_case: bool = False) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.fold_case = fold_case
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.first, self.count, self.ids = np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        count = np.fromiter(map(len, found), np.int64, len(found))
        first = len(self.ids) + np.cumsum(count) - count
        at = np.searchsorted(self.keys, keys)
        self.keys, self.first, self.count = (
            np.insert(old, at, new) for old, new in ((self.keys, keys), (self.first, first), (self.count, count))
        )
        self.ids = np.concatenate([self.ids, np.fromiter((i for e in found for i in e), np.uint32, int(count.sum()))])

    def _encode_block(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys, example, which = np.unique(byte_hashes(data, starts, ends, self.fold_case), return_index=True, return_inverse=True)
        if len(self.keys) > KEPT_PIECES:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        if not known.all():
            new = example[~known]
            raw = data.tobytes()
            self._learn(keys[~known], [raw[a:b].decode() for a, b in zip(starts[new], ends[new])])
            at = np.searchsorted(self.keys, keys)
        at = at[which]
        counts = self.count[at].astype(np.int64)
        ids = self.ids[spread(self.first[at], counts)]
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(total[np.searchsorted(starts, offsets)])

    def encode(self, texts: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by ``end`` if given, and where each text's ids begin.

        A null text has none of its own.
        """
        parts = [self._encode_block(block) for _, block in blocks(texts)]
        if not parts:
            return np.empty(0, np.uint32), np.zeros(1, np.int64)
        ids, counts = (np.concatenate(x) for x in zip(*parts))
        if end is not None:
            ids = np.insert(ids, np.cumsum(counts), np.uint32(end))
            counts = counts + 1
        return ids, np.concatenate([[0], np.cumsum(counts)])


@lru_cache(maxsize=2)
def piece_encoder(path: str, fold_case: bool = False) -> PieceEncoder:
    """One encoder per worker process and file."""
    return PieceEncoder(path, fold_case)
