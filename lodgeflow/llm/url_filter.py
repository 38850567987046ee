"""Judges urls by a rule list held in a cascade of Bloom filters.

The first filter holds the listed keys. Keys of the corpus that it takes for listed by
mistake go into the second, listed keys that the second mistakes go into the third, and so
on until no mistake is left. As every key of the corpus took part, the answer is exact
for all of them, and reading it needs no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
WORD_BITS = 64


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


@dataclass
class BloomFilter:
    """Bits of a filter as a JSON list of 64-bit words, which Spark reads once per query."""

    words: str
    bits: int
    hashes: int
    seed: int

    @staticmethod
    def _places(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(bits)) for i in range(hashes)]

    @staticmethod
    def of(keys: DataFrame, count: int, bits_per_key: float, seed: int) -> BloomFilter:
        """Filter over the column ``key``; the driver gets its words, in number a fixed share of ``count``."""
        bits = WORD_BITS * math.ceil(count * bits_per_key / WORD_BITS)
        hashes = max(1, round(bits_per_key * math.log(2)))
        place = keys.select(F.explode(F.array(*BloomFilter._places(F.col("key"), bits, hashes, seed))).alias("place"))
        words = place.groupBy(F.floor(F.col("place") / WORD_BITS).cast("int").alias("word")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(place % {WORD_BITS} as int))")).alias("set"))
        filled = [0] * (bits // WORD_BITS)
        for word, value in words.collect():
            filled[word] = value
        return BloomFilter(str(filled), bits, hashes, seed)

    def has(self, key: Column) -> Column:
        words = F.from_json(F.lit(self.words), "array<bigint>")
        checks = [F.getbit(F.get(words, F.floor(p / WORD_BITS).cast("int")), (p % WORD_BITS).cast("int")) == 1
                  for p in self._places(key, self.bits, self.hashes, self.seed)]
        found = checks[0]
        for check in checks[1:]:
            found = found & check
        return found


@dataclass
class FilterCascade:
    levels: list[BloomFilter]

    @staticmethod
    def of(listed: DataFrame, universe: DataFrame) -> FilterCascade:
        """Cascade that tells which keys of ``universe`` are in ``listed``; both have a column ``key``.

        The first filter is so sharp that it mistakes about as many keys as are listed;
        the next ones pass every second key. All filters together follow the list in size.
        """
        listed = listed.select("key").distinct()
        inside, outside, levels = listed, universe.select("key"), []
        count = inside.count()
        per_key = 1.44 * math.log2(2 + universe.agg(F.approx_count_distinct("key")).first()[0] / max(1, count))
        while count:
            levels.append(BloomFilter.of(inside, count, per_key, len(levels)))
            mistaken = outside.filter(levels[-1].has(F.col("key"))).distinct()
            if len(levels) == 1:
                mistaken = mistaken.join(listed, "key", "left_anti")
            inside, outside, count, per_key = mistaken, inside, mistaken.count(), 1.44
        return FilterCascade(levels)

    def has(self, key: Column) -> Column:
        """The first level that lacks the key decides: an odd one says it isn't listed, an even one that it is."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for number, level in reversed(list(enumerate(self.levels, 1))):
            answer = F.when(level.has(key), answer).otherwise(F.lit(number % 2 == 0))
        return answer


def rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """All rules that could fit: the host and each domain above it, with the start of the path in each length."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths)), lambda p: p.isNotNull())
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host and all
    subdomains if the path starts with the rule's. Urls that no rule fits, null ones among
    them, have a null rule and the verdict ``default``. A rule listed with both verdicts
    blocks. Columns of these names are replaced.
    """
    keyed = rules.select(F.concat("host", "path").alias("key"), "verdict", F.length("path").alias("length"))
    lengths = sorted(r[0] for r in keyed.select("length").distinct().collect())
    parts = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    keys = rule_keys(F.col("host"), F.col("path"), lengths)
    listed = FilterCascade.of(keyed, parts.select(F.explode(keys).alias("key")))
    blocking = FilterCascade.of(keyed.filter("verdict = 'block'"), keyed)
    fitting = F.transform(F.filter(keys, listed.has), lambda k: F.struct(F.length(k).alias("length"), k.alias("key")))
    ruled = parts.withColumn("rule", F.array_max(fitting)["key"])
    return ruled.withColumn("verdict", F.when(F.col("rule").isNull(), default).when(blocking.has(F.col("rule")), "block").otherwise("allow"))
