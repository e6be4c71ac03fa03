"""A manifest of a dataset: one digest for all of it, and a proof for each document.

Documents are the leaves of hash trees, one tree per group (such as a language), and the
trees' roots are the leaves of a last one. Whoever holds the root can tell from a
document and its proof (the digests beside its way up) whether it is part of the dataset, unchanged.

A tree may have any number of leaves, so it is worked on in superblocks of ``SPAN``
consecutive nodes:

1. up: each superblock is reduced to one node, these nodes form superblocks again, until one is left;
2. down: each superblock is cogrouped with the one row that says what lies beside its
   way to the root. There the local levels are built, and the proofs joined and folded.

Only digests move, never texts, and no task holds more than a superblock.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasaudit.llm.tables import written

FANOUT = 8
#: Levels of a superblock, and how many nodes it spans.
HEIGHT = 4
SPAN = FANOUT**HEIGHT
NODE = "tree string, place long, total long, digest string"
OUTER = "tree string, place long, subroot string, root string, left array<string>, right array<string>"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of some values in turn, each as its length in bytes and its text, or a dash for null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def local_levels(nodes: list[str], total: int) -> list[list[str]]:
    """A superblock's levels, from its nodes up; ``total`` is how many nodes its tree has at their level."""
    levels = [nodes]
    while total > 1 and len(levels) <= HEIGHT:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
        total = -(-total // FANOUT)
    return levels


def beside(levels: list[list[str]], i: int) -> tuple[list[str], list[str]]:
    """For each level, the digests left and right of the way up from node ``i``."""
    left, right = [], []
    for nodes in levels[:-1]:
        first = i - i % FANOUT
        left.append("".join(nodes[first:i]))
        right.append("".join(nodes[i + 1 : first + FANOUT]))
        i //= FANOUT
    return left, right


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` by ``order``, and how many the tree has in ``total``.

    Rows are sorted over all partitions. Only the counts of each partition are added up in one
    place, so a tree may hold most rows.
    """
    by = ["tree", *order]
    rows = written(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()))
    rows = rows.withColumn("part", F.shiftright("at", 33))
    runs = rows.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", "first", F.sum("n").over(whole).alias("total"), F.coalesce(before, F.lit(0)).alias("before"))
    place = F.col("at") - F.col("first") + F.col("before")
    return rows.join(runs, ["tree", "part"]).withColumn("place", place).drop("at", "part", "first", "before")


def block() -> Column:
    return F.floor(F.col("place") / SPAN).alias("block")


def floors(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, then the nodes that their superblocks come to, and so on until each tree has one."""

    def top(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        tree, place, total = group["tree"].iloc[0], int(group["place"].iloc[0]), int(group["total"].iloc[0])
        digest = local_levels(group["digest"].tolist(), total)[-1][0]
        return pd.DataFrame({"tree": [tree], "place": [place // SPAN], "total": [-(-total // SPAN)], "digest": [digest]})

    found = [nodes.select("tree", "place", "total", "digest")]
    while len(found) == 1 or found[-1].filter("total > 1").head(1):
        found.append(written(found[-1].groupBy("tree", block()).applyInPandas(top, NODE)))
    return found


def outer_nodes(found: list[DataFrame], outer: DataFrame) -> DataFrame:
    """What lies beside the way to the root, for each node of the lowest of ``found``; ``outer`` has it for the highest."""

    def extend(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        group, above = group.sort_values("place"), above.iloc[0]
        levels = local_levels(group["digest"].tolist(), int(group["total"].iloc[0]))
        ways = [beside(levels, i) for i in range(len(group))]
        return pd.DataFrame(
            {
                "tree": group["tree"],
                "place": group["place"],
                "subroot": above["subroot"],
                "root": above["root"],
                "left": pd.Series([left + list(above["left"]) for left, _ in ways], index=group.index),
                "right": pd.Series([right + list(above["right"]) for _, right in ways], index=group.index),
            }
        )

    for nodes in reversed(found[:-1]):
        beyond = outer.groupBy("tree", F.col("place").alias("block"))
        outer = written(nodes.groupBy("tree", block()).cogroup(beyond).applyInPandas(extend, OUTER))
    return outer


def dataset_manifest(
    docs: DataFrame, fields: list[str], tree: str, order: str, presented: dict[str, Column] | None = None
) -> DataFrame:
    """Proof of every document, and whether a presented version of it passes.

    A leaf is the digest of ``fields``. Leaves of a ``tree`` value stand by ``order``; eight consecutive nodes
    become one until one is left, the tree's ``subroot``. The subroots by tree value (null first) come to
    the ``root`` the same way. ``presented`` replaces fields by what a reader holds: ``folded_root`` is the root that follows
    from its leaf and the manifest's digests, and ``verified`` tells whether it is the true one.

    Returns ``order``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of the digests beside the way
    up), ``folded_root`` and ``verified``. Null values count as such, apart from empty text. Rows of equal ``order`` (null
    first) stand by their digests; repeated rows are leaves each. Other columns play no part, whatever their names.
    """
    held = [(presented or {}).get(f, F.col(f)) for f in fields]
    leaves = written(
        docs.select(
            F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
            F.col(order).alias("id"),
            leaf_digest([F.col(f) for f in fields]).alias("digest"),
            leaf_digest(held).alias("held") if presented else F.lit(None).cast("string").alias("held"),
            F.monotonically_increasing_id().alias("row"),  # so that many equal rows spread over partitions
        )
    )
    leaves = placed(leaves, ["id", "digest", "row"]).drop("row")
    found = floors(leaves)
    roots = placed(found[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    last = floors(roots)
    nothing = F.array().cast("array<string>")
    root = last[-1].select("tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"), nothing.alias("left"), nothing.alias("right"))
    above = roots.select("name", "digest", "place").join(outer_nodes(last, root).drop("tree"), "place")
    above = above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "left", "right")
    beyond = outer_nodes(found[1:], above)

    def prove(group: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        group, outer = group.sort_values("place"), outer.iloc[0]
        levels = local_levels(group["digest"].tolist(), int(group["total"].iloc[0]))
        rows: Iterator = zip(group["id"], group["digest"], group["held"])
        proofs = []
        for i, (key, leaf, held) in enumerate(rows):
            left, right = beside(levels, i)
            left, right = left + list(outer["left"]), right + list(outer["right"])
            node = leaf if held is None else held
            for a, b in zip(left, right):
                # A way's step without neighbours still hashes its only node.
                node = sha256(a + node + b)
            proofs.append((key, leaf, outer["subroot"], outer["root"], sha256("".join(a + b for a, b in zip(left, right))), node))
        return pd.DataFrame(proofs, columns=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    # Ids travel as text, since pandas turns whole numbers with nulls among them into fractions.
    rows = leaves.withColumn("id", F.col("id").cast("string")).groupBy("tree", block())
    proofs = rows.cogroup(beyond.groupBy("tree", F.col("place").alias("block"))).applyInPandas(
        prove, "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )
    return proofs.select(
        F.col("id").cast(docs.schema[order].dataType).alias(order),
        "leaf",
        "subroot",
        "root",
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
