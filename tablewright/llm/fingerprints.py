"""Fingerprints of documents that show which paragraphs two versions differ in.

A document is a set of paragraph digests: its lines, long ones cut at words
chosen by their own hash, so that an edit changes the pieces around it only.
The fingerprint is an invertible Bloom lookup table. Each digest is added to
three cells, which keep a count and two sums. Subtracting one version's table
from the other's cancels what they share. A cell left with one digest gives it
away; taking that out of its other cells frees more, until all differing
digests are known.

A table grows with its document, so that about a quarter of the text can change.
To compare documents of different length, the larger table is folded to the
size of the smaller. If some digests stay stuck and the texts are at hand,
larger tables are made and compared.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.llm.words import blocks, byte_hashes, mix, split_words

#: Cells in each third of the smallest table, and pieces of a text for each such cell in larger ones.
CELLS, PIECES_A_CELL = 4, 3
CELL = np.dtype([("sum", "<u8"), ("check", "<u4"), ("count", "<i4")])
COMPARED = "fingerprint string, other_fingerprint string, likeness double"
_LINE_FEED, _PIECE_WORDS = 0x0A, 8


def paragraph_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all pieces, repeated ones told apart by their number, and the text of each."""
    words = split_words(texts)
    if not len(words.starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    breaks = np.concatenate([[0], np.cumsum(words.data == _LINE_FEED)])
    begins = np.zeros(len(words.starts) + 1, bool)
    begins[:-1] = words.hashes() % np.uint64(_PIECE_WORDS) == 0
    begins[1:-1] |= breaks[words.starts[1:]] > breaks[words.starts[:-1]]
    begins[words.offsets] = True
    first = np.flatnonzero(begins[:-1])
    text = words.text_of()[first]
    starts = words.starts[first]
    opens = np.diff(text, prepend=-1) != 0
    starts[opens] = words.text_offsets[text[opens]]  # white space before the first word belongs to it
    ends = np.append(starts[1:], len(words.data))
    last = np.append(opens[1:], True)
    ends[last] = words.text_offsets[text[last] + 1]
    digests = byte_hashes(words.data, starts, ends)
    order = np.lexsort((digests, text))
    digests, text = digests[order], text[order]
    again = np.zeros(len(digests), bool)
    again[1:] = (digests[1:] == digests[:-1]) & (text[1:] == text[:-1])
    place = np.arange(len(digests))
    number = place - np.maximum.accumulate(np.where(again, 0, place))
    return mix(digests + number.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03), 12), text


class Tables:
    """Lookup tables of many documents, three times ``cells`` cells each: counts, sums of digests, sums of checks."""

    def __init__(self, n: int, cells: int) -> None:
        self.n, self.cells = n, cells
        self.counts = np.zeros(n * 3 * cells, np.int64)
        self.sums, self.checks = np.zeros(n * 3 * cells, np.uint64), np.zeros(n * 3 * cells, np.uint32)

    @classmethod
    def of(cls, texts: list[str]) -> Tables:
        """Tables from strings of equal length."""
        raw = np.frombuffer(b"".join(map(base64.b64decode, texts)), CELL)
        tables = cls(len(texts), len(raw) // (3 * len(texts)))
        tables.counts, tables.sums, tables.checks = raw["count"].astype(np.int64), raw["sum"].copy(), raw["check"].copy()
        return tables

    def texts(self) -> list[str]:
        """Each table as a string."""
        raw = np.empty(len(self.counts), CELL)
        raw["count"], raw["sum"], raw["check"] = self.counts, self.sums, self.checks
        return [base64.b64encode(row.tobytes()).decode() for row in raw.reshape(self.n, -1)]

    def folded(self, cells: int) -> Tables:
        """The same documents in fewer cells, as if they had been added to tables of that size."""
        tables = Tables(self.n, cells)
        for name in ("counts", "sums", "checks"):
            values = getattr(self, name)
            setattr(tables, name, values.reshape(self.n, 3, -1, cells).sum(axis=2, dtype=values.dtype).ravel())
        return tables

    def pieces(self) -> np.ndarray:
        """How many digests each table holds."""
        return self.counts.reshape(self.n, 3, -1)[:, 0].sum(axis=1)

    def add(self, digests: np.ndarray, document: np.ndarray, sign: np.ndarray | int = 1) -> Tables:
        sign = np.broadcast_to(np.asarray(sign, np.int64), len(digests))
        digest, check = digests * sign.astype(np.uint64), _check(digests) * sign.astype(np.uint32)
        for third in range(3):
            cell = (mix(digests, 14 + third) % np.uint64(self.cells)).astype(np.int64)
            at = (3 * document + third) * self.cells + cell
            np.add.at(self.counts, at, sign)
            np.add.at(self.sums, at, digest)
            np.add.at(self.checks, at, check)
        return self

    def subtract(self, other: Tables) -> Tables:
        self.counts -= other.counts
        self.sums -= other.sums
        self.checks -= other.checks
        return self

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Digests, documents and signs of what is left in the tables, and which documents came out whole."""
        found = []
        while True:
            at = np.flatnonzero(np.abs(self.counts) == 1)
            sign = self.counts[at]
            digest = self.sums[at] * sign.astype(np.uint64)
            pure = self.checks[at] * sign.astype(np.uint32) == _check(digest)
            document, digest, sign = at[pure] // (3 * self.cells), digest[pure], sign[pure]
            if not len(digest):
                break
            order = np.lexsort((digest, document))
            document, digest, sign = document[order], digest[order], sign[order]
            new = np.ones(len(digest), bool)
            new[1:] = (digest[1:] != digest[:-1]) | (document[1:] != document[:-1])
            found.append((digest[new], document[new], sign[new]))
            self.add(digest[new], document[new], -sign[new])
        whole = ~(self.counts.reshape(self.n, -1).any(axis=1) | self.sums.reshape(self.n, -1).any(axis=1))
        found.append((np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)))
        return *(np.concatenate(x) for x in zip(*found)), whole


def _check(digests: np.ndarray) -> np.ndarray:
    return mix(digests, 13).astype(np.uint32)


def fingerprints(digests: np.ndarray, document: np.ndarray, n: int) -> np.ndarray:
    """The fingerprint of each of ``n`` documents, from the digests of their pieces."""
    pieces = np.bincount(document, minlength=n)
    cells = 1 << np.ceil(np.log2(np.maximum(pieces / PIECES_A_CELL, CELLS))).astype(int)
    found = np.empty(n, object)
    for size in np.unique(cells):
        own = np.flatnonzero(cells == size)
        among = cells[document] == size
        found[own] = Tables(len(own), int(size)).add(digests[among], np.searchsorted(own, document[among])).texts()
    return found


def stored_likeness(prints: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Likeness of pairs of fingerprints; NaN where too much differs to be recovered from them."""
    found = np.full(len(prints), np.nan)
    lengths = np.array([[len(x) for x in side] for side in (prints, others)]).reshape(2, -1)
    for pair in np.unique(lengths, axis=1).T:
        at = np.flatnonzero((lengths.T == pair).all(axis=1))
        one, two = Tables.of(list(prints[at])), Tables.of(list(others[at]))
        one, two = (t.folded(min(one.cells, two.cells)) for t in (one, two))
        total = one.pieces() + two.pieces()
        _, document, _, whole = one.subtract(two).peel()
        differ = np.bincount(document, minlength=len(at))
        found[at[whole]] = (1 - differ / np.maximum(total, 1))[whole]
    return found


def likeness(fingerprint: Column | str, other: Column | str) -> Column:
    """How alike two stored fingerprints are, as ``compared`` has it; null where one is null or too much differs."""

    @F.arrow_udf("double")
    def compare(prints: pa.Array, others: pa.Array) -> pa.Array:
        sides = [np.array(x.to_pylist(), object) for x in (prints, others)]
        known = np.flatnonzero([a is not None and b is not None for a, b in zip(*sides)])
        found = np.full(len(prints), np.nan)
        found[known] = stored_likeness(*(side[known] for side in sides))
        return pa.array(found, from_pandas=True)

    return compare(fingerprint, other)


def differences(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], n: int) -> tuple[np.ndarray, ...]:
    """Digests that only one of two versions has, their documents, and 1 for the first version or -1 for the other."""
    found, open_ones, cells = [], np.arange(n), 2 * CELLS
    while len(open_ones):
        number = np.full(n, -1)
        number[open_ones] = np.arange(len(open_ones))
        sides = [(digest[number[document] >= 0], number[document][number[document] >= 0]) for digest, document in (one, other)]
        tables = Tables(len(open_ones), cells).add(*sides[0]).subtract(Tables(len(open_ones), cells).add(*sides[1]))
        digest, document, sign, whole = tables.peel()
        keep = whole[document]
        found.append((digest[keep], open_ones[document[keep]], sign[keep]))
        open_ones, cells = open_ones[~whole], 2 * cells
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def compared(text: Column | str, other: Column | str) -> Column:
    """Fingerprints of two versions and their likeness, as a struct.

    The likeness is the share of both versions' pieces that the other has too:
    1 for equal texts, also empty ones, 0 if they share nothing. A null text is
    empty.
    """

    @F.arrow_udf(COMPARED)
    def compare(texts: pa.Array, others: pa.Array) -> pa.Array:
        prints, other_prints, found = [], [], []
        for start, block in blocks(texts, 1 << 19):
            n = len(block)
            one, two = (paragraph_digests(x) for x in (block, others.slice(start, n)))
            own, others_own = fingerprints(*one, n), fingerprints(*two, n)
            near = stored_likeness(own, others_own)
            stuck = np.flatnonzero(np.isnan(near))
            if len(stuck):  # too much differs for these tables
                sides = [(digest[np.isin(text, stuck)], np.searchsorted(stuck, text[np.isin(text, stuck)])) for digest, text in (one, two)]
                total = sum(np.bincount(text, minlength=len(stuck)) for _, text in sides)
                near[stuck] = 1 - np.bincount(differences(*sides, len(stuck))[1], minlength=len(stuck)) / np.maximum(total, 1)
            prints += own.tolist()
            other_prints += others_own.tolist()
            found.append(near)
        columns = [pa.array(prints, pa.string()), pa.array(other_prints, pa.string()), pa.array(np.concatenate([np.empty(0), *found]))]
        return pa.StructArray.from_arrays(columns, ["fingerprint", "other_fingerprint", "likeness"])

    return compare(text, other)
