"""Document fingerprints as invertible Bloom lookup tables of paragraph digests.

Every digest is added to three cells, each holding a count, the exclusive-or of the
digests and of their check values. Subtracting two documents' tables cancels what
they share. A cell with one digest left gives it away; taking it out of its other
cells uncovers more, until the differing paragraphs are known. If the tables are
too small for the difference, larger ones are built and tried again.

``fingerprint`` and ``likeness`` are column functions, so versions may come from anywhere: another
column, a join, or yesterday's table.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from gasaudit.llm.passages import mix

CELLS = 24
HASHES = 3
#: A paragraph ends at a line break, at the end of a sentence, or after this many words without one.
PARAGRAPH = re.compile(r"[^\n.!?]*[.!?\n]+|[^\n.!?]+")
LONGEST_WORDS = 24
#: Paragraphs take several times the memory of their text, so few texts are cut at once.
TEXTS_AT_ONCE = 500


def paragraphs(text: str) -> list[bytes]:
    """The text cut after sentences and lines; very long ones after every ``LONGEST_WORDS`` words."""
    out = []
    for part in PARAGRAPH.findall(text):
        raw = part.encode()
        if len(raw) > 6 * LONGEST_WORDS and len(words := raw.split(b" ")) > LONGEST_WORDS:
            out += [b" ".join(words[i : i + LONGEST_WORDS]) for i in range(0, len(words), LONGEST_WORDS)]
        else:
            out.append(raw)
    return out


def digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Paragraph digests of all texts, and the text of each. A repeated paragraph counts each time."""
    parts = [paragraphs(t) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
    flat = np.empty(len(owner), dtype=object)
    flat[:] = [x for p in parts for x in p]
    codes = pd.util.hash_array(flat, categorize=False)
    order = np.lexsort((codes, owner))
    codes, owner = codes[order], owner[order]
    first = np.r_[True, (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])][: len(codes)]
    place = np.arange(len(codes))
    nth = place - np.maximum.accumulate(np.where(first, place, 0))
    return mix(codes + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), owner


class Tables:
    """One lookup table per document, all of ``cells`` cells."""

    def __init__(self, n: int, cells: int):
        self.part = cells // HASHES
        self.cells = self.part * HASHES
        self.count = np.zeros(n * self.cells, dtype=np.int64)
        self.keys = np.zeros(n * self.cells, dtype=np.uint64)
        self.checks = np.zeros(n * self.cells, dtype=np.uint64)

    def add(self, codes: np.ndarray, owner: np.ndarray, sign: np.ndarray | int = 1) -> None:
        check = mix(codes ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        for i in range(HASHES):
            spread = mix(codes + np.uint64(i + 1))
            cell = owner * self.cells + i * self.part + (spread % np.uint64(self.part)).astype(np.int64)
            np.add.at(self.count, cell, sign)
            np.bitwise_xor.at(self.keys, cell, codes)
            np.bitwise_xor.at(self.checks, cell, check)

    def text(self, i: int) -> str:
        mine = slice(i * self.cells, (i + 1) * self.cells)
        raw = self.count[mine].astype("<u2").tobytes() + self.keys[mine].astype("<u8").tobytes()
        return base64.b64encode(raw + self.checks[mine].astype("<u4").tobytes()).decode()

    def peel(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """How many digests differ in each of ``n`` subtracted tables, and whether all were recovered."""
        found = np.zeros(n, dtype=np.int64)
        while True:
            pure = np.flatnonzero(np.abs(self.count) == 1)
            codes = self.keys[pure]
            pure = pure[mix(codes ^ np.uint64(0xA5A5A5A5A5A5A5A5)) == self.checks[pure]]
            if not len(pure):
                break
            codes, owner, sign = self.keys[pure], pure // self.cells, self.count[pure]
            order = np.lexsort((codes, owner))
            new = np.r_[True, (codes[order][1:] != codes[order][:-1]) | (owner[order][1:] != owner[order][:-1])]
            once = order[new]
            self.add(codes[once], owner[once], -sign[once])
            found += np.bincount(owner[once], minlength=n)
        rest = (self.count != 0) | (self.keys != 0)
        return found, ~rest.reshape(n, self.cells).any(axis=1)


def differences(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """How many digests are in only one of the two documents, for ``n`` pairs; ``a`` and ``b`` as from ``digests``."""
    out = np.zeros(n, dtype=np.int64)
    left, cells = np.arange(n), CELLS
    while len(left):
        rank = np.full(n, -1)
        rank[left] = np.arange(len(left))
        tables = Tables(len(left), cells)
        for (codes, owner), sign in ((a, 1), (b, -1)):
            mine = rank[owner] >= 0
            tables.add(codes[mine], rank[owner[mine]], sign)
        found, done = tables.peel(len(left))
        out[left[done]] = found[done]
        left, cells = left[~done], cells * 3
    return out


def shared_parts(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Shared part of the paragraphs of both documents: 1 for equal, 0 for nothing in common."""
    total = np.bincount(a[1], minlength=n) + np.bincount(b[1], minlength=n)
    return np.where(total > 0, 1 - differences(a, b, n) / np.maximum(total, 1), 1.0)


def sketch_texts(found: tuple[np.ndarray, np.ndarray], n: int) -> list[str]:
    tables = Tables(n, CELLS)
    tables.add(*found)
    return [tables.text(i) for i in range(n)]


def in_slices(n: int) -> Iterator[slice]:
    return (slice(at, at + TEXTS_AT_ONCE) for at in range(0, n, TEXTS_AT_ONCE))


def text_sketches(texts: pd.Series) -> pd.Series:
    found = []
    for s in in_slices(len(texts)):
        some = texts.iloc[s].tolist()
        found += sketch_texts(digests(some), len(some))
    return pd.Series(found, dtype=object)


def text_likeness(texts: pd.Series, others: pd.Series) -> pd.Series:
    found = []
    for s in in_slices(len(texts)):
        a, b = texts.iloc[s].tolist(), others.iloc[s].tolist()
        found += shared_parts(digests(a), digests(b), len(a)).tolist()
    return pd.Series(found, dtype="float64")


def fingerprint(text: Column) -> Column:
    """The lookup table of a text's paragraphs, as text. Equal texts have equal ones; null counts as empty."""

    @F.pandas_udf("string")
    def sketches(texts: pd.Series) -> pd.Series:
        return text_sketches(texts)

    return sketches(F.coalesce(text.cast("string"), F.lit("")))


def likeness(text: Column, other: Column) -> Column:
    """Shared part of the paragraphs of two texts, 0 to 1, from their tables' difference.

    Each paragraph counts as often as it stands in a text. Null counts as empty, and two empty texts are equal.
    """

    @F.pandas_udf("double")
    def compare(texts: pd.Series, others: pd.Series) -> pd.Series:
        return text_likeness(texts, others)

    return compare(*[F.coalesce(c.cast("string"), F.lit("")) for c in (text, other)])
