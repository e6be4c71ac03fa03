"""Near copies by the share of word shingles that two documents have in common.

1. ``SAMPLES`` smallest hashes (MinHash) of each document's shingle set make bands, and an odd sketch:
   a bitmap in which every sample flips one bit. Samples that two documents share cancel each other in the
   exclusive-or of their sketches, so its bit count tells high similarities closely.
2. Documents that agree in a band are compared by sketch. What may be similar enough forms clusters.
3. Inside each cluster the full shingle sets are compared; only they decide.

Documents with equal sets are one node throughout, so thousands of copies cost no more than one. Groups are never
paired out: a search spreads from one member to all that are near, and goes on from those among the rest.
A group too large for a task is cut into blocks that share one member. Whoever is linked to it
needs no further comparison with the others; only the rest meets every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasaudit.llm.components import connected_components
from gasaudit.llm.passages import mix
from gasaudit.llm.simhash import stars
from gasaudit.llm.tables import written

U = np.uint64
SAMPLES, ROWS_PER_BAND, SKETCH_BITS = 128, 4, 512
WORDS_AT_ONCE = 1 << 19
#: Most sketches of one group, and most shingles of one cluster, that a task compares at once.
SKETCHES_PER_BLOCK, SHINGLES_PER_BLOCK = 1 << 15, 1 << 20
#: So many documents in clusters (about 50 MB) go to where the texts are; beyond it, texts and clusters are joined by a shuffle.
BROADCAST_ROWS = 1_500_000
#: Groups up to this size are compared all at once, larger ones by search.
SMALL_GROUP = 8
FACTORS = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64) * U(0x9E3779B97F4A7C15)) | U(1)


def shingle_sets(texts: list[str | None], size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Bounded runs of texts: first text, the distinct shingle hashes of all in turn, and how many each has.

    Words stand between ASCII white space, A-Z lower-cased. A text of fewer than ``size`` words is one shingle.
    """
    first, words, lengths = 0, [], []
    for i, text in enumerate(texts):
        own = text.encode().lower().split() if text else []
        words += own
        lengths.append(len(own))
        if len(words) >= WORDS_AT_ONCE or i == len(texts) - 1:
            flat = np.empty(len(words), dtype=object)
            flat[:] = words
            yield first, *_distinct_shingles(pd.util.hash_array(flat, categorize=False), np.array(lengths), size)
            first, words, lengths = i + 1, [], []


def _distinct_shingles(codes: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    owner, ends = np.repeat(np.arange(len(lengths)), lengths), np.repeat(np.cumsum(lengths), lengths)
    place, sums = np.arange(len(codes)), np.zeros(len(codes), dtype=np.uint64)
    for j in range(size):
        inside = np.flatnonzero(place + j < ends)
        sums[inside] += codes[inside + j] * FACTORS[j]
    whole = (place + size <= ends) | (place == ends - lengths[owner])
    owner, sums = owner[whole], mix(sums[whole])
    order = np.lexsort((sums, owner))
    owner, sums = owner[order], sums[order]
    new = np.ones(len(sums), dtype=bool)
    new[1:] = (sums[1:] != sums[:-1]) | (owner[1:] != owner[:-1])
    return sums[new], np.bincount(owner[new], minlength=len(lengths))


def signatures(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each set (none empty): a hash of all of it, its bands, and its odd sketch."""
    starts = np.r_[0, np.cumsum(counts)[:-1]]
    rows = np.arange(len(counts))
    bits = np.zeros((len(counts), SKETCH_BITS), dtype=bool)
    bands = np.zeros((len(counts), SAMPLES // ROWS_PER_BAND), dtype=np.uint64)
    for k in range(SAMPLES):
        sample = np.minimum.reduceat(codes * FACTORS[k] + FACTORS[SAMPLES + k], starts)
        bits[rows, (mix(sample + U(k)) % U(SKETCH_BITS)).astype(np.int64)] ^= True
        bands[:, k // ROWS_PER_BAND] += mix(sample) * FACTORS[k]
    return mix(np.add.reduceat(mix(codes ^ FACTORS[0]), starts) + counts.astype(np.uint64)), bands, np.packbits(bits, axis=1)


def most_flipped(similarity: float) -> int:
    """How many bits of two sketches may differ at ``similarity`` or more, with five standard deviations to spare."""
    least = similarity - 5 * (similarity * (1 - similarity) / SAMPLES) ** 0.5
    return int(SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - least) / SKETCH_BITS)))


def spread(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of ``n`` members that are near each other, at most one for each.

    ``near`` tells which of some members are near one of them.
    """
    links, left = [], np.arange(n)
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            i = queue.pop()
            hit = near(i, left)
            if hit.any():
                found, left = left[hit], left[~hit]
                links.append((np.full(len(found), i), found))
                queue += found.tolist()
    return links


def link_sketches(task: pd.DataFrame, most: int) -> pd.DataFrame:
    """Links between nodes of a group whose sketches differ in ``most`` bits at most."""
    task = task.sort_values(["group", "node"], kind="stable")
    prints = np.frombuffer(b"".join(task["sketch"]), dtype=np.uint64).reshape(len(task), -1)
    group, node = task["group"].to_numpy(), task["node"].to_numpy()
    ends = np.flatnonzero(np.r_[group[1:] != group[:-1], True]) + 1
    size = np.diff(np.r_[0, ends])
    pairs = [(np.zeros(0, int), np.zeros(0, int))]
    small = np.flatnonzero(np.repeat(size <= SMALL_GROUP, size))
    for step in range(1, SMALL_GROUP):
        a = small[small + step < len(group)]
        a = a[group[a] == group[a + step]]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]).sum(axis=1) <= most]
        pairs.append((a, a + step))
    for end, n in zip(ends[size > SMALL_GROUP].tolist(), size[size > SMALL_GROUP].tolist()):
        own = prints[end - n : end]
        found = spread(n, lambda i, left: np.bitwise_count(own[left] ^ own[i]).sum(axis=1) <= most)
        pairs += [(a + end - n, b + end - n) for a, b in found]
    a, b = (np.concatenate(x) for x in zip(*pairs))
    root = stars(a, b, len(group))
    moved = np.flatnonzero(root != np.arange(len(group)))
    return pd.DataFrame({"a": node[moved], "b": node[root[moved]]}).drop_duplicates()


def link_sets(task: pd.DataFrame, size: int, percent: int) -> pd.DataFrame:
    """Links between nodes of a group whose full shingle sets overlap by ``percent`` of their union."""
    out = []
    for _, members in task.groupby("group"):
        members = members.drop_duplicates("node")
        sets = [own for _, codes, counts in shingle_sets(members["text"].tolist(), size) for own in np.split(codes, np.cumsum(counts)[:-1])]
        lengths = np.array([len(s) for s in sets])
        flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
        cuts = np.r_[0, np.cumsum(lengths)]
        marks = np.zeros(len(flat), dtype=bool)
        held = {"of": np.arange(len(sets)), "flat": flat}

        def near(i: int, left: np.ndarray) -> np.ndarray:
            if 2 * len(left) < len(held["of"]):
                held["of"], held["flat"] = left, np.concatenate([flat[cuts[j] : cuts[j + 1]] for j in left])
            own = flat[cuts[i] : cuts[i + 1]]
            marks[own] = True
            of = held["of"]
            shared = np.add.reduceat(marks[held["flat"]], np.r_[0, np.cumsum(lengths[of])[:-1]], dtype=np.int64)
            marks[own] = False
            shared = shared[np.searchsorted(of, left)]
            return 100 * shared >= percent * (lengths[i] + lengths[left] - shared)

        node = members["node"].to_numpy()
        out += [pd.DataFrame({"a": node[a], "b": node[b]}) for a, b in spread(len(sets), near)]
    return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []}, dtype="int64")


def links_in_groups(members: DataFrame, most: int, link: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Links (a, b) that connect all nodes of each group that ``link`` finds near each other.

    ``members`` has ``group``, ``node``, ``weight`` and what ``link`` needs; a task gets members up to about ``most`` in weight.
    """
    sizes = members.groupBy("group").agg(F.sum("weight").alias("total"), F.count("*").alias("n"), F.min("node").alias("pivot"))
    sizes = written(sizes.filter("n > 1"))
    everything, largest = (int(x or 0) for x in sizes.agg(F.sum("total"), F.max("total")).first())
    tasks = 1 + 4 * everything // most
    parts = F.ceil(F.col("total") / most)
    joined = members.join(sizes, "group")

    def dealt(rows: DataFrame, part: Column) -> DataFrame:
        """Whole groups share tasks; each part of a large one has its own."""
        rows = rows.withColumn("group", F.when(parts > 1, F.xxhash64("group", part)).otherwise(F.col("group")))
        task = F.when(parts > 1, F.col("group")).otherwise(F.pmod("group", F.lit(tasks)))
        return rows.withColumn("task", task).select("task", *members.columns)

    def all_parts(n: Column) -> Column:
        return F.sequence(F.lit(0).cast("long"), n - 1)

    own = F.array(F.pmod(F.xxhash64("node"), parts))
    places = F.explode(F.when(F.col("node") == F.col("pivot"), all_parts(parts)).otherwise(own)).alias("part")
    found = dealt(joined.select("*", places), F.col("part")).groupBy("task").applyInPandas(link, "a long, b long")
    if largest <= most:
        return found
    found = written(found)
    large = written(joined.filter(parts > 1))
    roots = written(connected_components(found))
    pivots = sizes.filter(parts > 1).select("group", "pivot").join(roots, F.col("pivot") == F.col("node"), "left")
    pivots = pivots.select("group", F.coalesce("root", "pivot").alias("main"))
    rest = large.join(roots, "node", "left").join(pivots, "group").filter(F.coalesce("root", "node") != F.col("main"))
    rest = written(rest.select(large.columns))
    others = rest.groupBy("group").agg(F.ceil(F.sum("weight") / most).alias("rest_parts"))
    here, there = F.explode(all_parts(parts)).alias("part"), F.explode(all_parts(F.col("rest_parts"))).alias("rest_part")
    left = large.join(others, "group").select("*", F.pmod(F.xxhash64("node"), parts).alias("part")).select("*", there)
    right = rest.join(others, "group").select("*", F.pmod(F.xxhash64("node", F.lit(1)), F.col("rest_parts")).alias("rest_part")).select("*", here)
    both = left.unionByName(right)
    again = dealt(both, F.xxhash64("part", "rest_part")).groupBy("task").applyInPandas(link, "a long, b long")
    return found.union(again)


def near_copies(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words_per_shingle: int = 5, percent: int = 80
) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``) of every document.

    Documents link when the shingles in both are at least ``percent`` of those in either. ``component_id`` is
    the smallest id reachable over links, a document's own included. Texts of fewer words than a shingle has are one
    shingle; null texts and those without words have none and link with nothing. Rows that repeat appear as often.
    A component whose ids are all null has a null ``component_id``.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    row_key = F.xxhash64("doc_id", "text")

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, codes, counts in shingle_sets(batch["text"].tolist(), words_per_shingle):
                full = np.flatnonzero(counts)
                node, bands, sketch = np.zeros(len(counts), np.uint64), [None] * len(counts), [None] * len(counts)
                if len(full):
                    node[full], own_bands, own_sketches = signatures(codes, counts[full])
                    for i, b, s in zip(full.tolist(), own_bands.view(np.int64), own_sketches):
                        bands[i], sketch[i] = b, s.tobytes()
                yield pd.DataFrame(
                    {"id": batch["id"].iloc[first : first + len(counts)], "row": batch["row"].iloc[first : first + len(counts)],
                     "n_shingles": counts, "node": node.view(np.int64), "bands": bands, "sketch": sketch}
                )

    signed = written(
        rows.select(F.col("doc_id").cast("string").alias("id"), row_key.alias("row"), "text")
        .mapInPandas(sign, "id string, row long, n_shingles long, node long, bands array<long>, sketch binary")
        .withColumn("id", F.col("id").cast(docs.schema[doc_id].dataType))
    )
    sets = written(
        signed.filter("n_shingles > 0")
        .groupBy("node")
        .agg(
            F.min("id").alias("first_id"),
            F.min("row").alias("row"),
            F.min("n_shingles").alias("weight"),
            F.first("bands").alias("bands"),
            F.first("sketch").alias("sketch"),
        )
    )
    dealt = sets.select("node", F.posexplode("bands").alias("band", "value")).select("node", F.xxhash64("band", "value").alias("group"))
    shared = dealt.groupBy("group").agg(F.count("*").alias("n")).filter("n > 1").select("group")
    banded = written(dealt.join(shared, "group", "left_semi")).join(sets.select("node", "sketch"), "node")
    flipped = most_flipped(percent / 100)
    candidates = links_in_groups(banded.withColumn("weight", F.lit(1)), SKETCHES_PER_BLOCK, lambda task: link_sketches(task, flipped))
    clusters = written(connected_components(candidates).join(sets.select("node", "row", "weight"), "node"))
    few = clusters.count() <= BROADCAST_ROWS
    texts = rows.select(row_key.alias("row"), "text").join(F.broadcast(clusters) if few else clusters, "row")
    texts = texts.groupBy(F.col("root").alias("group"), "node", "weight").agg(F.first("text").alias("text"))
    confirmed = links_in_groups(written(texts), SHINGLES_PER_BLOCK, lambda task: link_sets(task, words_per_shingle, percent))
    rooted = sets.select("node", "first_id").join(connected_components(confirmed), "node", "left")
    rooted = written(rooted.select("node", "first_id", F.coalesce("root", "node").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = signed.select("id", "n_shingles", "node").join(rooted.join(smallest, "root").select("node", "component_id"), "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"))
