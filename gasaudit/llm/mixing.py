"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the
source's target over its size. Laid end to end, these expectations form a line;
after one random shift a document is emitted once for each whole number that
its stretch crosses. The total is then exact to one copy, and because documents
lie in order of their size, the number of words comes close to the target as well. In a
small source one long document can still miss it, so of some random shifts, with slightly more or fewer copies
for all, the one counts whose words come nearest.

The running sum never needs a source in one place. Sizes are added up per source, blocks of
documents of equal size per size, and each document only adds its rank inside its block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasaudit.llm.tables import free_name

WORD = "[^\\x20\\x09-\\x0D]++"
#: Expected copies are whole multiples of 2**-SCALE_BITS, so sums and shifts are exact.
SCALE_BITS = 20
SCALE = 1 << SCALE_BITS
ROWS_PER_BLOCK = 500_000
#: Tried for each source: how many copies to expect, as a part of the plain expectation, each with its own random shift.
LEVELS = [1 + (i % 16 - 8) / 40 for i in range(64)]


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Share the sum of all sizes among sources.

    ``sizes`` has ``source`` and ``source_size``. Sources in code point order, null last,
    weigh ``weights`` in turn. No target exceeds ``most`` times its source's size; what is
    cut off goes to the others by weight until none is above. Adds ``target``.
    """
    everything = Window.partitionBy()
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int"))
    full = F.col("source_size") * most
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    levels = (
        sizes.withColumn("weight", weight)
        .withColumn("full_at", full / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("cut", F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("open", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("cut")) / F.col("open"))
        .withColumn("place", F.row_number().over(order))
        # The first source, by how soon it is full, that stays below its limit sets the level for all later ones.
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(everything))
    )
    target = F.least(full.cast("double"), F.coalesce(F.col("level.level") * F.col("weight"), full.cast("double")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    order: str = "doc_id",
    weights: tuple[int, ...] = (5, 2, 1),
    most: int = 3,
    seed: int = 7,
) -> DataFrame:
    """``docs`` with the number of copies that a mix of target weights takes of each.

    Adds ``size`` (words), ``source_size``, ``target`` and ``copies`` (0 to ``most``).
    Null and empty texts have size 0 and a null source is a source of its own. Rows that
    repeat count each. Reruns agree: the shift depends only on ``seed`` and the source.
    Extra columns stay; a result name that is taken gets an underscore.
    """
    size, source_size, target, copies = (free_name(docs, c) for c in ("size", "source_size", "target", "copies"))
    key, block = free_name(docs, "mix_key"), free_name(docs, "mix_block")
    blocks = 1 + docs.count() // ROWS_PER_BLOCK
    same_row = F.xxhash64(F.col(order).cast("string"), F.col(text))
    sized = docs.select(
        "*",
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias(size),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias(key),
        F.pmod(F.xxhash64(F.col(order).cast("string")), F.lit(blocks)).alias(block),
    )
    counts = sized.groupBy(
        F.col(key).alias("key"), F.col(source).cast("string").alias("source"), F.col(size).alias("size"), F.col(block).alias("block")
    ).agg(F.count("*").alias("docs"))
    sizes = counts.groupBy("key", "source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    share = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * SCALE)).otherwise(0)
    targets = source_targets(sizes, weights, most).select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("key"),
        F.col("source_size").alias("all_words"),
        F.col("target").alias("wanted"),
        share.alias("share"),
    )
    earlier = (Window.unboundedPreceding, -1)
    lines = counts.groupBy("key", "size").agg(F.sum("docs").alias("docs")).join(targets, "key")
    shorter = F.sum("docs").over(Window.partitionBy("key").orderBy("size").rowsBetween(*earlier))
    lines = lines.withColumn("shorter", F.coalesce(shorter, F.lit(0)))

    def crossed(begin: Column, length: Column) -> Column:
        return F.shiftright(begin + length, SCALE_BITS) - F.shiftright(begin, SCALE_BITS)

    def attempt(i: int, level: float) -> Column:
        share = F.least(F.lit(most * SCALE), F.floor(F.col("share") * level))
        shift = F.pmod(F.xxhash64(F.col("key"), F.lit(seed), F.lit(i)), F.lit(SCALE))
        words = F.sum(F.col("size") * crossed(F.col("shorter") * share + shift, F.col("docs") * share))
        return F.struct(F.abs(words - F.max("wanted")).alias("miss"), F.max(share).alias("share"), F.max(shift).alias("shift"))

    attempts = F.array_min(F.array(*[attempt(i, level) for i, level in enumerate(LEVELS)]))
    best = lines.groupBy("key").agg(attempts.alias("best")).select("key", "best.share", "best.shift")
    blocks_before = F.sum("docs").over(Window.partitionBy("key", "size").orderBy("block").rowsBetween(*earlier))
    begins = (
        counts.select("key", "size", "block", F.coalesce(blocks_before, F.lit(0)).alias("docs_before"))
        .join(lines.drop("docs", "share"), ["key", "size"])
        .join(best, "key")
        .withColumn("begin", F.col("shift") + (F.col("shorter") + F.col("docs_before")) * F.col("share"))
    )
    rank = F.row_number().over(Window.partitionBy(key, size, block).orderBy(order, same_row))
    copied = crossed(F.col("begin") + (rank - 1) * F.col("share"), F.col("share"))
    return (
        sized.join(
            begins,
            (sized[key] == begins["key"]) & (sized[size] == begins["size"]) & (sized[block] == begins["block"]),
        )
        .drop(begins["key"], begins["size"], begins["block"])
        .select(
            *[sized[c] for c in docs.columns],
            sized[size],
            F.col("all_words").alias(source_size),
            F.col("wanted").alias(target),
            copied.cast("long").alias(copies),
        )
    )
