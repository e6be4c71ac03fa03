"""Where a passage of fixed width in one text occurs anywhere else in the table.

Comparing every document with every other grows with the square of the table,
and a shuffle of every window would carry the text many times over. Instead
each window of ``width`` units (words or bytes) is represented by its
smallest hashed ``seed`` (a few consecutive units). Equal windows have equal
seeds at the same place, so

1. every text is cut into *pieces*: the longest runs of windows that share
   one seed. A piece is a few numbers: place, seed hash, content hash. Pieces
   whose seed occurs once in the table have no partner and go;
2. pieces with equal content are counted before they move, so thousands of
   copies become one row;
3. the content of each remaining distinct piece goes to the shard of its
   seed. Every possible partner of its windows is in the same shard. A shard
   is bounded in size, and an exact matcher finds the repeated spans there;
4. spans travel back to all documents that hold the piece.

A seed with very many different surroundings would overfill its shard; its
pieces are cut into slices, spread by what all windows of a slice contain (their
core). Where one core has too many different slices, as at the edges of a passage
that many texts share, no shard takes them: their windows are counted one by one by hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasaudit.llm.tables import free_name, written

U = np.uint64
BASE = 0x9E3779B97F4A7C15
PLACE_BITS = 24
CHUNK_UNITS = 1 << 20
#: A piece's place is one number: part of its text's key, its start and how many windows it has.
START_BITS = 32
WINDOW_BITS = 9
#: Into how many slices a piece of a frequent seed is cut.
SLICES = 6
#: What travels with a wanted piece or slice: ``core`` deals it out, ``offset`` is its first window in the piece.
PIECE = ("copies", "seed", "body", "core", "offset")
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> U(31))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(29))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * U(BASE))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept between calls."""
    if not _powers or len(_powers[0]) < n:
        both = []
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            steps = np.full(max(n, CHUNK_UNITS + 1), base, dtype=np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers[:] = both
    return _powers[0], _powers[1]


@dataclass(frozen=True)
class Words:
    """Texts as words between ASCII white space."""

    def split(self, text: str | None) -> list[bytes]:
        return text.encode().split() if text else []

    def codes(self, parts: list[list[bytes]]) -> np.ndarray:
        flat = np.empty(sum(map(len, parts)), dtype=object)
        flat[:] = [word for part in parts for word in part]
        return pd.util.hash_array(flat, categorize=False)

    def content(self, part: list[bytes]) -> bytes:
        return b" ".join(part)


@dataclass(frozen=True)
class Bytes:
    """Texts as UTF-8 bytes."""

    def split(self, text: str | None) -> bytes:
        return text.encode() if text else b""

    def codes(self, parts: list[bytes]) -> np.ndarray:
        return BYTE_CODES[np.frombuffer(b"".join(parts), dtype=np.uint8)]

    def content(self, part: bytes) -> bytes:
        return part


def sliding_min(a: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, by doubling."""
    k = 1
    while 2 * k <= width:
        a = np.minimum(a[:-k], a[k:])
        k *= 2
    return np.minimum(a[: len(a) - (width - k)], a[width - k :]) if width > k else a


def content_hashes(codes: np.ndarray) -> Callable[[np.ndarray | slice, np.ndarray | slice], np.ndarray]:
    """A function of (begin, end) that hashes the units between, wherever they stand."""
    n = len(codes)
    power, inverse = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * power[:n], out=sums[1:])
    return lambda a, b: mix((sums[b] - sums[a]) * inverse[a])


def cut(codes: np.ndarray, lengths: np.ndarray, width: int, seed: int) -> dict[str, np.ndarray]:
    """The pieces of some texts whose unit codes follow each other.

    ``text`` is the position of the piece's text in ``lengths``, ``start`` its first
    unit there and ``begin`` the same among all codes, ``windows`` how many windows it holds, ``anchor`` where in it the seed stands.
    """
    n = len(codes)
    if n < width:
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "begin", "windows", "anchor", "seed", "body")}
    content = content_hashes(codes)
    grams = content(slice(0, n - seed + 1), slice(seed, n + 1))
    low = U((1 << PLACE_BITS) - 1)
    place = np.arange(len(grams), dtype=np.uint64)
    anchors = (sliding_min((grams & ~low) | place, width - seed + 1) & low).astype(np.int64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.flatnonzero(owner[: n - width + 1] == owner[width - 1 :])
    if not len(starts):
        return cut(codes[:0], lengths[:0], width, seed)
    anchors = anchors[starts]
    first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1])])
    windows = np.diff(np.r_[first, len(starts)])
    begin = starts[first]
    offsets = np.r_[0, np.cumsum(lengths)]
    return {
        "text": owner[begin],
        "start": begin - offsets[owner[begin]],
        "begin": begin,
        "windows": windows,
        "anchor": anchors[first] - begin,
        "seed": grams[anchors[first]].view(np.int64),
        "body": content(begin, begin + windows + width - 1).view(np.int64),
    }


def chunks(parts: list, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Consecutive texts of bounded total length, with each one's position and first unit.

    A long text comes in several runs that share ``width`` - 1 units, so that each window is in one of them.
    """
    step = CHUNK_UNITS - width + 1
    runs, size = [], 0
    for i, part in enumerate(parts):
        for first in range(0, max(1, len(part) - width + 1), step):
            run = part[first : first + CHUNK_UNITS] if len(part) > CHUNK_UNITS else part
            if size and size + len(run) > CHUNK_UNITS:
                yield _columns(runs)
                runs, size = [], 0
            runs.append((i, first, run))
            size += len(run)
    if runs:
        yield _columns(runs)


def _columns(runs: list[tuple]) -> tuple[np.ndarray, np.ndarray, list]:
    at, first, parts = zip(*runs)
    return np.array(at), np.array(first), list(parts)


def slices(codes: np.ndarray, found: dict[str, np.ndarray], width: int, seed: int) -> tuple[np.ndarray, ...]:
    """The pieces' windows in runs whose seed stands at about the same place: piece, first and last window, core.

    Equal windows fall in the same run and have equal cores (a hash of what all of a run's
    windows contain), so the core can deal them out.
    """
    content = content_hashes(codes)
    step = max(1, (width - seed + 1) // SLICES)
    last = found["anchor"][:, None] - np.arange(0, width - seed + 1, step)
    low, high = np.maximum(0, last - step + 1), np.minimum(found["windows"][:, None] - 1, last)
    piece, run = np.nonzero(low <= high)
    begin = found["begin"][piece] + last[piece, run]
    return piece, low[piece, run], high[piece, run], content(begin, begin - step + 1 + width).view(np.int64)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Join overlapping or touching (begin, end) rows."""
    if len(spans) < 2:
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.r_[True, spans[1:, 0] > reach[:-1]]
    last = np.r_[np.flatnonzero(first)[1:] - 1, len(spans) - 1]
    return np.c_[spans[first, 0], reach[last]]


def with_repeated_spans(
    docs: DataFrame,
    text: str,
    unit: Words | Bytes,
    width: int,
    seed: int,
    shard_pieces: int,
    match: Callable[[list[bytes], np.ndarray, int], list[np.ndarray]],
) -> tuple[DataFrame, str]:
    """``docs`` with a column of the spans whose windows occur elsewhere, and that column's name.

    The column holds begin and end positions in turn, in units, unsorted and
    possibly overlapping (see ``merge_spans``); null means none. ``match``
    gets the contents of a shard's distinct pieces, how often each occurs and
    the width, and returns the repeated spans of each. ``shard_pieces`` is how many
    pieces with partners stand behind one shard, so the number of shards follows
    the table. ``width`` may exceed ``seed`` by 510 at most.
    """
    k1, k2, spans = (free_name(docs, c) for c in ("passage_key1", "passage_key2", "passage_spans"))
    columns = [docs[c] for c in docs.columns]
    value = docs[text].cast("string")
    rest = [F.to_json(F.struct(*[c for n, c in zip(docs.columns, columns) if n != text]))] if len(columns) > 1 else []
    keyed = docs.select(*columns, F.xxhash64(value, *rest).alias(k1), F.shiftright(F.xxhash64(*rest, value, F.lit(1)), START_BITS + WINDOW_BITS).alias(k2))

    def cuts(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]]:
        for at, first, parts in chunks([unit.split(t) for t in batch[text]], width):
            codes = unit.codes(parts)
            found = cut(codes, np.array([len(p) for p in parts]), width, seed)
            found["start"] = found["start"] + first[found["text"]]
            yield at[found["text"]], codes, found

    def seed_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, _, found in cuts(batch):
                seeds, counts = np.unique(found["seed"], return_counts=True)
                yield pd.DataFrame({"seed": seeds, "n": counts})

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            one, two = batch[k1].to_numpy(), batch[k2].to_numpy()
            for owner, _, found in cuts(batch):
                place = two[owner] << (START_BITS + WINDOW_BITS) | found["start"] << WINDOW_BITS | found["windows"]
                yield pd.DataFrame({"seed": found["seed"], "body": found["body"], "k1": one[owner], "place": place})

    texts = keyed.select(k1, k2, text)
    again = texts.select(text).mapInPandas(seed_counts, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    found = texts.mapInPandas(pieces, "seed long, body long, k1 long, place long")
    # Written first, so that Spark can split a frequent seed's share of the join.
    shared = written(found.join(written(again.filter("n > 1").select("seed")), "seed", "left_semi"))
    shards = 1 + shared.count() // shard_pieces
    start = F.shiftright("place", WINDOW_BITS).bitwiseAND((1 << START_BITS) - 1).cast("int")
    kinds = shared.groupBy("seed", "body").agg(F.count("*").alias("copies"), F.min(F.struct("k1", "place")).alias("at"))
    frequent = written(kinds.groupBy("seed").count().filter(F.col("count") > shard_pieces // 4).select("seed"))
    whole = (F.col("seed").alias("core"), F.lit(0).alias("offset"))

    def asked(wanted: DataFrame) -> DataFrame:
        """The documents that hold wanted pieces, each with its pieces as flat numbers."""
        numbers = F.array(start.cast("long"), F.col("place").bitwiseAND((1 << WINDOW_BITS) - 1), *(F.col(c).cast("long") for c in PIECE))
        lists = wanted.groupBy("k1", F.shiftright("place", START_BITS + WINDOW_BITS).alias("k2")).agg(
            F.flatten(F.collect_list(numbers)).alias("wanted")
        )
        # The join takes every column of the documents, so that Spark reuses its shuffle for the last join.
        return keyed.join(lists, (keyed[k1] == lists["k1"]) & (keyed[k2] == lists["k2"])).drop(lists["k1"], lists["k2"])

    def each_piece(batches: Iterator[pd.DataFrame]) -> Iterator[Iterator[tuple]]:
        """Per document: the units of each wanted piece, its first unit and window count, and its ``PIECE`` numbers."""
        for batch in batches:
            for value, numbers in zip(batch[text], batch["wanted"]):
                parts = unit.split(value)
                yield ((parts[n[0] : n[0] + n[1] + width - 1], *n) for n in numbers.reshape(-1, 2 + len(PIECE)).tolist())

    def cut_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["k1", "place", "copies", "seed", "body", "core", "offset"]
        for batch in batches:
            rows: list[tuple] = []
            for one, two, pieces in zip(batch[k1], batch[k2], each_piece(iter([batch]))):
                for part, begin, _, copies, key, body, *_ in pieces:
                    codes = unit.codes([part])
                    piece = cut(codes, np.array([len(part)]), width, seed)
                    for low, high, core in zip(*(column.tolist() for column in slices(codes, piece, width, seed)[1:])):
                        place = two << (START_BITS + WINDOW_BITS) | (begin + low) << WINDOW_BITS | (high - low + 1)
                        rows.append((one, place, copies, key, body, core, low))
            yield pd.DataFrame(rows, columns=columns)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pieces in each_piece(batches):
            for part, _, n, copies, key, body, _, offset in pieces:
                content = content_hashes(unit.codes([part]))(np.arange(n), np.arange(n) + width).view(np.int64)
                yield pd.DataFrame({"seed": key, "body": body, "offset": np.arange(offset, offset + n), "content": content, "copies": copies})

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            offsets = batch.pop("offsets")
            batch["spans"] = [merge_spans(np.c_[o, o + width]).ravel().astype(np.int32) for o in offsets]
            yield batch

    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["shard", "seed", "body", "offset", "copies", "content"]
        rows: list[tuple] = []
        for pieces in each_piece(batches):
            rows += [(core % shards, key, body, offset, copies, unit.content(part)) for part, _, _, copies, key, body, core, offset in pieces]
            if len(rows) >= 20_000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    def matched(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.drop_duplicates(["seed", "body", "offset"])  # a row that the table holds twice sent them twice
        found = match(shard["content"].tolist(), shard["copies"].to_numpy(), width)
        keep = [i for i, s in enumerate(found) if len(s)]
        offset = shard["offset"].to_numpy()
        return pd.DataFrame(
            {
                "seed": shard["seed"].to_numpy()[keep],
                "body": shard["body"].to_numpy()[keep],
                "spans": pd.Series([(found[i] + offset[i]).ravel().astype(np.int32) for i in keep], dtype=object),
            }
        )

    pieces_wanted, crowded = kinds.select("at.*", "copies", "seed", "body", *whole), None
    if not frequent.isEmpty():
        rare = pieces_wanted.join(frequent, "seed", "left_anti")
        often = asked(pieces_wanted.join(frequent, "seed", "left_semi"))
        # A row that the table holds twice sends its slices twice.
        sliced = written(often.mapInPandas(cut_slices, "k1 long, place long, copies long, seed long, body long, core long, offset int").distinct())
        many = written(sliced.groupBy("core").count().filter(F.col("count") > shard_pieces).select("core"))
        pieces_wanted = rare.unionByName(sliced.join(many, "core", "left_anti"))
        crowded = None if many.isEmpty() else sliced.join(many, "core", "left_semi")
    repeated = (
        asked(pieces_wanted)
        .mapInPandas(contents, "shard long, seed long, body long, offset int, copies long, content binary")
        .groupBy("shard")
        .applyInPandas(matched, "seed long, body long, spans array<int>")
    )
    if crowded is not None:
        # Written first, so that Spark can split a frequent window's share of the join.
        found = asked(crowded).mapInPandas(windows, "seed long, body long, offset int, content long, copies long")
        each = written(found.groupBy("seed", "body", "offset", "content").agg(F.max("copies").alias("copies")))
        again = each.groupBy("seed", "content").agg(F.sum("copies").alias("n")).filter("n > 1").select("seed", "content")
        alone = each.join(written(again), ["seed", "content"], "left_semi").groupBy("seed", "body").agg(F.collect_list("offset").alias("offsets"))
        repeated = repeated.unionByName(alone.mapInPandas(runs, "seed long, body long, spans array<int>"))
    hits = (
        shared.join(repeated, ["seed", "body"])
        .select(
            "k1",
            F.shiftright("place", START_BITS + WINDOW_BITS).alias("k2"),
            F.transform("spans", lambda s: s + start).alias("spans"),
        )
        .groupBy("k1", "k2")
        .agg(F.flatten(F.collect_list("spans")).alias(spans))
    )
    joined = keyed.join(hits, (keyed[k1] == hits["k1"]) & (keyed[k2] == hits["k2"]), "left")
    return joined.drop(hits["k1"], hits["k2"], k1, k2), spans
