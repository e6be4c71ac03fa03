"""Allow and block rules for urls, held in cascades of Bloom filters.

A Bloom filter says yes to some keys that were never listed. When all keys that
can be asked are known, those false positives can be listed in a second filter,
the second filter's mistakes about the listed keys in a third, and so on until
a level makes none. The cascade then answers exactly for every key of the corpus
and needs about one byte per listed key, so it travels inside the plan as a literal
and urls need no join.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasaudit.llm.tables import free_name, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class FilterCascade:
    """Exact membership of listed keys among all keys of a known universe.

    ``levels`` holds (number of bits, hashes per key, 64-bit words) of each filter.
    """

    def __init__(self, levels: list[tuple[int, int, list[int]]]):
        self.levels = levels

    @staticmethod
    def _places(key: Column, level: int, bits: int, hashes: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(hashes)]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> FilterCascade:
        """Both tables have one column ``key`` without repeats; ``universe`` includes the listed keys it can be asked.

        The first filter lets through about as many others as are listed; each later one halves
        what is left. Only filter words, whose number follows the list, come to the driver.
        """
        cascade = cls([])
        inside, outside = listed, universe.join(listed, "key", "left_anti")
        n_inside, n_outside = inside.count(), outside.count()
        while n_inside:
            hashes = max(1, round(math.log2(max(2.0, n_outside / n_inside))))
            bits = 64 * math.ceil(1.45 * hashes * n_inside / 64)
            place = F.explode(F.array(*cls._places(F.col("key"), len(cascade.levels), bits, hashes)))
            words = dict(
                inside.select(place.alias("place"))
                .groupBy(F.shiftright("place", 6).alias("word"))
                .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))
                .collect()
            )
            cascade.levels.append((bits, hashes, [words.get(i, 0) for i in range(bits // 64)]))
            passed = outside.filter(cascade._passes(F.col("key"), len(cascade.levels) - 1))
            inside, outside = passed, inside
            n_inside, n_outside = inside.count(), n_inside
        return cascade

    def _passes(self, key: Column, level: int) -> Column:
        bits, hashes, words = self.levels[level]
        table = F.from_json(F.lit(json.dumps(words)), "array<bigint>")  # folded to one literal when planned
        hit = F.lit(True)
        for place in self._places(key, level, bits, hashes):
            word = F.element_at(table, (F.shiftright(place, 6) + 1).cast("int"))
            hit = hit & (F.getbit(word, (place % 64).cast("int")) == 1)
        return hit

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        found = F.lit(False)
        for level in reversed(range(len(self.levels))):
            found = self._passes(key, level) & ~found
        return found


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str, str]], url: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides about the url, and its ``verdict``.

    A rule is (``allow`` or ``block``, host, path). It fits its host and all subdomains where
    the url's path starts with the rule's; the longest rule (host and path together, then
    the longer host) wins. Rule paths start with a slash. Urls that no rule fits have a null
    rule and the verdict ``otherwise``; null urls and those without ``://`` have empty host and
    path. Rows stay as they are, repeated ones too; a result name that is taken gets an underscore.
    """
    spark: SparkSession = pages.sparkSession
    host, path, rule, verdict = (free_name(pages, c) for c in ("host", "path", "rule", "verdict"))
    split = pages.withColumns({host: url_host(F.col(url)), path: url_path(F.col(url))})
    lengths = sorted({len(p) for _, _, p in rules})
    labels = F.split(F.col(host), "\\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(
        F.array(*[F.when(F.length(path) >= n, F.substring(F.col(path), 1, n)) for n in lengths]), lambda p: p.isNotNull()
    )
    keys = F.flatten(F.transform(suffixes, lambda h: F.transform(starts, lambda p: F.concat(h, p))))

    listed = spark.createDataFrame([(h + p, a == "block") for a, h, p in rules], "key string, block boolean").distinct()
    universe = written(split.select(F.explode(keys).alias("key")).distinct())
    is_listed = FilterCascade.build(listed.select("key"), universe.union(listed.select("key")).distinct())
    is_blocked = FilterCascade.build(listed.filter("block").select("key"), listed.select("key"))

    fitting = F.filter(keys, is_listed.contains)
    best = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k), F.locate("/", k), k.alias("key"))))["key"]
    judged = split.withColumn(rule, best)
    return judged.withColumn(
        verdict,
        F.when(F.col(rule).isNull(), F.lit(otherwise)).otherwise(
            F.when(is_blocked.contains(F.col(rule)), F.lit("block")).otherwise(F.lit("allow"))
        ),
    )
