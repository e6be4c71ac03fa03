"""Finding benchmark items inside documents by a prefix-filtered set join.

A document holds a window of an item only if it holds every shingle of that window.
So it is enough to look for one: shingles are ordered by how rare they are in the
documents, and a window is searched by its rarest (its necessary prefix). Where
that shingle stands gives the only place where the window can start; places
outside the text fall away, and the words are then compared one by one.
Everything is DataFrame expressions: documents are read once, and only rows that hold
a benchmark shingle are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasaudit.llm.tables import free_name, written
from gasaudit.llm.url_filters import LOWER, UPPER

ITEM_WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]++"
SHINGLE = 5
#: Benchmarks with more distinct shingles than this are joined by a shuffle, not sent to every task.
BROADCAST_SHINGLES = 2_000_000


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, other letters as they are."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def item_words(text: Column) -> Column:
    """Words of letters, digits and all characters beyond ASCII; none for null."""
    return F.coalesce(F.regexp_extract_all(lower_ascii(text), F.lit(ITEM_WORD), F.lit(0)), F.array().cast("array<string>"))


def _windows(benchmark: DataFrame, item: str, text: str, size: int) -> DataFrame:
    """One row per item window: ``item``, ``window`` (its words)."""
    words = benchmark.select(F.col(item).cast("string").alias("item"), item_words(F.col(text)).alias("words"))
    length = F.size("words")
    last = F.greatest(length - size + 1, F.lit(1))
    return words.filter(length > 0).select("item", F.explode(F.transform(F.sequence(F.lit(1), last), lambda i: F.slice("words", i, size))).alias("window"))


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    size: int = 13,
    words_per_hit: int = 20,
) -> DataFrame:
    """``docs`` with the benchmark items that occur in each.

    A window is ``size`` consecutive words of an item; a shorter item is one window, one
    without words none. Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``items`` (sorted distinct item ids as strings) and ``contaminated``: whether there is
    a hit word, and at least one for every ``words_per_hit`` words of the document. Null texts have no words; items with a
    null id count for hits only. Rows that repeat get equal results. Extra columns stay; a
    result name that is taken gets an underscore.
    """
    n_words, n_hit, items, contaminated = (free_name(docs, c) for c in ("n_words", "n_hit", "items", "contaminated"))
    k1, k2 = free_name(docs, "match_key1"), free_name(docs, "match_key2")
    row = F.to_json(F.struct(*[c for c in docs.columns if c != text])) if len(docs.columns) > 1 else F.lit("")
    keyed = docs.withColumns({k1: F.xxhash64(F.col(text), row), k2: F.xxhash64(row, F.col(text), F.lit(1))})

    windows = written(_windows(benchmark, item, item_text, size))
    length = F.least(F.size("window"), F.lit(SHINGLE))
    shingles = (
        windows.select("window", length.alias("length"))
        .distinct()
        .select("window", "length", F.posexplode(F.transform(F.sequence(F.lit(1), F.size("window") - F.col("length") + 1), lambda i: F.xxhash64(F.slice("window", i, F.col("length"))))).alias("offset", "code"))
    )
    shingles = written(shingles)
    lengths = sorted(r[0] for r in shingles.select("length").distinct().collect())  # at most SHINGLE numbers
    codes = shingles.select("length", "code").distinct()
    small = codes.count() <= BROADCAST_SHINGLES

    words = keyed.select(k1, k2, item_words(F.col(text)).alias("words"))
    hits = None
    for n in lengths or [SHINGLE]:
        wanted = codes.filter(F.col("length") == n).select("code")
        places = words.select(
            k1,
            k2,
            "words",
            F.posexplode(F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(1))), lambda i: F.xxhash64(F.slice("words", i, n)))).alias("place", "code"),
        )
        # Around a hit, only the words that a window can cover go on.
        begin = F.greatest(F.col("place") - (size - n), F.lit(0))
        found = places.join(F.broadcast(wanted) if small else wanted, "code").select(
            F.col(k1).alias("k1"), F.col(k2).alias("k2"), F.lit(n).alias("length"), "code", "place", begin.alias("begin"),
            F.slice("words", begin + 1, F.lit(2 * size - n)).alias("near"),
        )
        hits = found if hits is None else hits.union(found)
    hits = written(hits)

    rarity = hits.groupBy("length", "code").count()
    rarest = (
        shingles.join(rarity, ["length", "code"], "left")  # a shingle that no document holds rules its window out
        .groupBy("window", "length")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "code")).alias("prefix"))
        .filter("prefix.count > 0")
        .select("length", "prefix.code", "prefix.offset", "window")
    )
    start = F.col("place") - F.col("offset")
    spans = (
        hits.join(rarest, ["length", "code"])
        .filter(start >= 0)
        .filter(start - F.col("begin") + F.size("window") <= F.size("near"))
        .filter(F.slice("near", start - F.col("begin") + 1, F.size("window")) == F.col("window"))
        .select("k1", "k2", "window", F.struct(start.alias("start"), F.size("window").alias("words")).alias("span"))
    )
    owners = windows.groupBy("window").agg(F.collect_set("item").alias("owners"))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["words"] - 1))))
    found = (
        spans.join(owners, "window")
        .groupBy("k1", "k2")
        .agg(F.collect_set("span").alias("spans"), F.collect_set("owners").alias("owners"))
        .select("k1", "k2", F.size(covered).cast("long").alias("covered"), F.array_sort(F.array_distinct(F.flatten("owners"))).alias("found"))
    )
    joined = keyed.join(found, (keyed[k1] == found["k1"]) & (keyed[k2] == found["k2"]), "left")
    n = F.coalesce(F.regexp_count(lower_ascii(keyed[text]), F.lit(ITEM_WORD)), F.lit(0)).cast("long")
    hit = F.coalesce(found["covered"], F.lit(0).cast("long"))
    return joined.select(
        *[keyed[c] for c in docs.columns],
        n.alias(n_words),
        hit.alias(n_hit),
        F.coalesce(found["found"], F.array().cast("array<string>")).alias(items),
        ((hit > 0) & (hit * words_per_hit >= n)).alias(contaminated),
    )
