"""Near-duplicate documents by SimHash, compared exactly in tiles.

A fingerprint has a bit for each sign of the summed shingle hashes, so texts that
share most shingles differ in few bits. Equal fingerprints are merged first. If two
differ in at most r bits, then of r + 1 blocks of their bits one is equal; each
fingerprint goes once to the group of each of its blocks. Inside a group, tiles of
fingerprints are compared exactly by exclusive-or and bit count, and tile pairs whose
population counts lie further apart than r are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasaudit.llm.components import connected_components
from gasaudit.llm.tables import free_name, written

TILE = 1024
SHINGLES_AT_ONCE = 1 << 18
FINGERPRINTS_PER_TASK = 100_000
#: Groups beyond this size are split by the blocks of their other bits.
LARGE_GROUP = 20_000


def text_fingerprint(text: str | None, words_per_shingle: int) -> int:
    """SimHash of the lower-cased (A-Z) text's word shingles; 0 without words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(words_per_shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1][: len(words) - size + 1].tolist()
    ends = ends[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(i, i + SHINGLES_AT_ONCE)
        codes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[part], ends[part])], dtype=">u8")
        ones += np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def simhash(text: Column, words_per_shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text column, as a signed number."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def stars(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For pairs of positions below ``n``, the smallest position connected to each."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def link_group(prints: np.ndarray, radius: int) -> np.ndarray:
    """Links that connect all fingerprints of a group within ``radius`` bits, directly or through others.

    At most one link per fingerprint and tile pair is kept, never all pairs.
    """
    weight = np.bitwise_count(prints)
    order = np.argsort(weight, kind="stable")
    prints, weight = prints[order], weight[order].astype(np.int64)
    links = []
    for i in range(0, len(prints), TILE):
        left = slice(i, i + TILE)
        for j in range(i, len(prints), TILE):
            right = slice(j, j + TILE)
            if weight[right][0] - weight[left][-1] > radius:
                break
            near = np.bitwise_count(prints[left, None] ^ prints[None, right]) <= radius
            a, b = np.nonzero(np.triu(near, 1) if i == j else near)
            if len(a):
                both = np.r_[prints[left], prints[right]]
                root = stars(a, b + len(prints[left]) if i != j else b, len(both))
                moved = np.flatnonzero(root != np.arange(len(both)))
                links.append(np.c_[both[moved], both[root[moved]]])
    return np.concatenate(links) if links else np.zeros((0, 2), dtype=np.uint64)


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits of each other."""
    bounds = [round(64 * i / (radius + 1)) for i in range(radius + 2)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(bounds, bounds[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def block(i: Column | int) -> Column:
        return F.element_at(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed]), i)

    count = prints.count()
    tasks = 1 + count * (radius + 1) // FINGERPRINTS_PER_TASK
    dealt = prints.select("fingerprint", F.explode(F.sequence(F.lit(1), F.lit(radius + 1))).alias("i")).select(
        "fingerprint", "i", block(F.col("i")).alias("value")
    )
    groups = dealt.groupBy("i", "value").count().filter("count > 1").select("i", "value", (F.col("count") > LARGE_GROUP).alias("large"))
    # Members of a large group differ in at most `radius` of the other bits too, so a second block splits it.
    second = F.when(F.col("large"), F.sequence(F.lit(1), F.lit(2 * radius + 2))).otherwise(F.array(F.lit(0)))
    halves = [x for a, b in zip(bounds, bounds[1:]) for x in ((1 << ((a + b) // 2)) - (1 << a), (1 << b) - (1 << ((a + b) // 2)))]
    halves = [m - (1 << 64) if m >> 63 else m for m in halves]
    part = F.element_at(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in halves]), F.greatest("j", F.lit(1)))
    inside = F.ceil(F.col("j") / 2) == F.col("i")
    members = (
        dealt.join(groups, ["i", "value"])
        .select("fingerprint", "i", "value", F.explode(second).alias("j"))
        .filter((F.col("j") == 0) | ~inside)
        .select("fingerprint", F.xxhash64("i", "value", "j", F.when(F.col("j") > 0, part)).alias("group"))
        .withColumn("task", F.pmod("group", F.lit(tasks)))
    )

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        task = task.sort_values("group", kind="stable")
        prints = task["fingerprint"].to_numpy().view(np.uint64)
        group = task["group"].to_numpy()
        ends = np.flatnonzero(np.r_[group[1:] != group[:-1], True]) + 1
        starts = np.r_[0, ends[:-1]]
        size = ends - starts
        found = [link_group(prints[a:b], radius) for a, b in zip(starts[size > 8], ends[size > 8])]
        # Small groups: every member meets its next few neighbours, all groups at once.
        for step in range(1, 8):
            a = np.flatnonzero(np.repeat(size <= 8, size))
            a = a[a + step < len(group)]
            a = a[group[a] == group[a + step]]
            near = np.bitwise_count(prints[a] ^ prints[a + step]) <= radius
            found.append(np.c_[prints[a[near]], prints[a[near] + step]])
        links = np.concatenate(found).view(np.int64)
        return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]}).drop_duplicates()

    return members.groupBy("task").applyInPandas(compare, "a long, b long")


def fingerprint_roots(prints: DataFrame, radius: int) -> DataFrame:
    """(``fingerprint``, ``root``) for each distinct fingerprint; linked ones share their root."""
    nodes = connected_components(fingerprint_links(prints, radius))
    return prints.join(nodes, prints["fingerprint"] == nodes["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words_per_shingle: int = 3, radius: int = 2
) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) of every document.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable over links, a document's own id
    included. Null texts and texts without words have fingerprint 0 and link like any
    other. Rows that repeat appear as often. A component whose ids are all null has a
    null ``component_id``.
    """
    prints = written(
        docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), words_per_shingle).alias("fingerprint"))
    )
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    rooted = distinct.join(fingerprint_roots(distinct.select("fingerprint"), radius), "fingerprint")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_one_of_each(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words_per_shingle: int = 3, radius: int = 2
) -> DataFrame:
    """``docs`` with one row for each group of near-duplicates (see ``near_duplicates``).

    The row with the smallest id stays (null ids come last); of rows that repeat, one.
    """
    row, print_ = free_name(docs, "row_number"), free_name(docs, "fingerprint")
    marked = written(docs.withColumns({row: F.monotonically_increasing_id(), print_: simhash(F.col(text), words_per_shingle)}))
    roots = fingerprint_roots(written(marked.select(F.col(print_).alias("fingerprint")).distinct()), radius)
    first = F.min(F.struct(F.col(doc_id).isNull().alias("last"), F.col(doc_id).alias("id"), F.col(row).alias("row")))
    # Equal fingerprints are reduced before the join, so a group of copies of any size moves as one row.
    firsts = marked.groupBy(F.col(print_).alias("fingerprint")).agg(first.alias("first"))
    kept = firsts.join(roots, "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
    return marked.join(kept, marked[row] == kept["first.row"], "left_semi").drop(row, print_)
