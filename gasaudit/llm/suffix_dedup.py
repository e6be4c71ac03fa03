"""Removing byte strings that occur elsewhere, by suffix arrays of bounded blocks.

A block's suffixes are sorted one bucket at a time, by their first bytes.
Repeated text makes long ties; comparing those byte by byte would take
quadratic time. A difference cover settles them: a set of residues such that
any two positions, moved forward by the same few bytes, both land on a sampled
position. The sampled positions are ranked once per block, so a tie takes one
comparison of two ranks, and only one bucket's suffixes are in memory.

``passages`` deals the texts into blocks, so that all equal strings meet in one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from gasaudit.llm.passages import Bytes, merge_spans, with_repeated_spans
from gasaudit.llm.tables import free_name

SEED_BYTES = 32
PIECES_PER_SHARD = 3000
BUCKET = 1 << 18
PERIOD = 31
#: Residues modulo PERIOD; every difference modulo PERIOD lies between two of them.
COVER = (1, 5, 11, 24, 25, 27)
#: SHIFT[a, b]: how far to move positions of residues a and b so that both are sampled.
SHIFT = np.array(
    [
        [next(s for s in range(PERIOD) if (a + s) % PERIOD in COVER and (b + s) % PERIOD in COVER) for b in range(PERIOD)]
        for a in range(PERIOD)
    ]
)
HEAD = 32


def _head(keys: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The first HEAD bytes at each position as four integers, the last one first."""
    return [keys[at + i] for i in (24, 16, 8, 0)]


def _order(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The order by some columns, the last one first, and where a new value begins in it.

    Half of the columns settle most rows; only ties look at the rest.
    """
    late, early = columns[: len(columns) // 2], columns[len(columns) // 2 :]
    order = np.lexsort(early)
    new = _changes(early, order)
    if late:
        tied = ~new
        tied[:-1] |= ~new[1:]
        rows = order[tied]
        group = np.cumsum(new)[tied]
        sort = np.lexsort([*(c[rows] for c in late), group])
        order[tied] = rows[sort]
        new[tied] |= _changes(late, rows[sort])
    return order, new


def _changes(columns: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    new = np.zeros(len(order), dtype=bool)
    for c in columns:
        c = c[order]
        new[1:] |= c[1:] != c[:-1]
    new[:1] = True
    return new


def _ranks(keys: np.ndarray, n: int, width: int) -> np.ndarray:
    """Ranks of the sampled positions by their next ``width`` bytes or more; 0 beyond the end."""
    at = np.flatnonzero(np.isin(np.arange(n) % PERIOD, COVER))
    rank = np.zeros(n + 2 * width + 4 * PERIOD, dtype=np.int64)
    columns = _head(keys, at)
    step = PERIOD
    while True:
        order, new = _order(columns)
        dense = np.empty(len(at), dtype=np.int64)
        dense[order] = np.cumsum(new)
        rank[at] = dense
        if step >= width or (len(at) and dense.max() == len(at)):
            return rank
        columns = [rank[at] * (len(at) + 2) + rank[at + step]]
        step *= 2


def _settle(order: np.ndarray, group: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Sort positions within groups of equal heads by the ranks of the difference cover.

    All groups are partitioned around a pivot at once; a group ends when its
    members are equal for the whole width.
    """
    out = order.copy()
    active = np.arange(len(order))
    while len(active):
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        size = np.diff(np.r_[first, len(group)])
        keep = np.repeat(size > 1, size)
        if not keep.all():
            active, group = active[keep], group[keep]
            continue
        at = out[active]
        pivot = np.repeat(at[first + size // 2], size)
        shift = SHIFT[at % PERIOD, pivot % PERIOD]
        side = np.sign(rank[at + shift] - rank[pivot + shift])
        key = np.repeat(np.arange(len(first)), size) * 3 + side + 1
        sort = np.argsort(key, kind="stable")
        out[active] = at[sort]
        key = key[sort]
        keep = key % 3 != 1
        active, group = active[keep], key[keep]
    return out


def sorted_suffixes(text: np.ndarray, at: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The positions ``at`` in order of the suffixes there, bucket by bucket.

    The order is that of the first ``width`` bytes; suffixes equal beyond may
    follow in any order. The end of the text counts as zero bytes.
    """
    padded = np.zeros(len(text) + 2 * width + 4 * PERIOD + HEAD + 8, dtype=np.uint8)
    padded[: len(text)] = text
    keys = np.ndarray(len(padded) - 8, dtype=">u8", buffer=padded, strides=(1,)).astype(np.uint64)
    rank = _ranks(keys, len(text) + PERIOD, width)
    lead = (keys[at] >> np.uint64(48)).astype(np.int64)
    ends = np.cumsum(np.bincount(lead, minlength=1 << 16))
    bucket = (ends // BUCKET)[lead]
    for b in np.unique(bucket):
        inside = at[bucket == b]
        order, new = _order(_head(keys, inside))
        yield _settle(inside[order], np.cumsum(new), rank)


def _equal(keys: np.ndarray, a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """Whether the ``width`` bytes at ``a`` and ``b`` agree."""
    alive = np.arange(len(a))
    for i in [width - 8, *range(0, width - 8, 8)]:
        alive = alive[keys[a[alive] + i] == keys[b[alive] + i]]
    out = np.zeros(len(a), dtype=bool)
    out[alive] = True
    return out


def match_block(contents: list[bytes], copies: np.ndarray, width: int) -> list[np.ndarray]:
    """Spans of each string covered by ``width`` bytes that occur at least twice in the block."""
    text = np.frombuffer(b"".join(contents), dtype=np.uint8)
    lengths = np.array([len(c) for c in contents])
    offsets = np.r_[0, np.cumsum(lengths)]
    owner = np.repeat(np.arange(len(contents)), lengths)
    at = np.flatnonzero(owner[: len(text) - width + 1] == owner[width - 1 :])
    keys = np.ndarray(len(text) - 7, dtype=np.uint64, buffer=text, strides=(1,))
    repeated = np.zeros(len(text), dtype=bool)
    for order in sorted_suffixes(text, at, width):
        same = _equal(keys, order[1:], order[:-1], width)
        hit = copies[owner[order]] > 1
        hit[1:] |= same
        hit[:-1] |= same
        repeated[order[hit]] = True
    starts = np.flatnonzero(repeated)
    mine = owner[starts]
    cuts = np.searchsorted(mine, np.arange(len(contents) + 1))
    out = []
    for i in range(len(contents)):
        s = starts[cuts[i] : cuts[i + 1]] - offsets[i]
        out.append(merge_spans(np.c_[s, s + width]))
    return out


def remove_repeated_bytes(docs: DataFrame, text: str = "text", width: int = 400) -> DataFrame:
    """Texts without the bytes covered by a ``width``-byte string that occurs anywhere else.

    Texts count as UTF-8; matches do not cross documents; every occurrence goes,
    and strings are judged on the input. Adds ``n_bytes``, ``kept`` (the remaining
    bytes, which may start or end inside a character) and ``removed_spans`` (begin
    and end bytes in turn, merged). Null and empty texts have no bytes. Rows that
    repeat are each other's repeats. Extra columns stay; a result name that is taken
    gets an underscore. ``width`` must be at least 40.
    """
    unit = Bytes()
    spanned, spans = with_repeated_spans(docs, text, unit, width, SEED_BYTES, PIECES_PER_SHARD, match_block)
    n_bytes, kept, removed = (free_name(docs, c) for c in ("n_bytes", "kept", "removed_spans"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [remove_spans(unit.split(t), s) for t, s in zip(batch[text], batch.pop(spans))]
            batch[n_bytes] = [len(unit.split(t)) for t in batch[text]]
            batch[kept] = pd.Series([r[0] for r in rows], index=batch.index, dtype=object)
            batch[removed] = pd.Series([r[1] for r in rows], index=batch.index, dtype=object)
            yield batch

    return spanned.mapInPandas(clean, f"{schema}, `{n_bytes}` long, `{kept}` binary, `{removed}` array<int>")


def remove_spans(raw: bytes, spans: np.ndarray | None) -> tuple[bytes, np.ndarray]:
    """The bytes outside the spans, and the merged spans."""
    if spans is None or not len(spans):
        return raw, np.zeros(0, dtype=np.int32)
    merged = merge_spans(np.asarray(spans, dtype=np.int64).reshape(-1, 2))
    kept, at = [], 0
    for begin, end in merged.tolist():
        kept.append(raw[at:begin])
        at = end
    kept.append(raw[at:])
    return b"".join(kept), merged.ravel().astype(np.int32)
