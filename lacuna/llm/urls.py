"""URL rules applied by a cascade of Bloom filters, exact on the corpus at hand.

Level 0 encodes the listed keys. It lets through some keys of the corpus that
are not listed; level 1 encodes those, level 2 the listed keys that level 1 lets
through, and so on until a level errs on no key. A key is listed if the first
level that rejects it is an odd one. Filters are plain arrays of 64-bit words in
the query plan, so that rules reach every task without a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.llm.common import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its place in the cascade, its hash functions and its 64-bit words."""

    number: int
    hashes: int
    words: tuple[int, ...]

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.number), F.lit(i), key), F.lit(64 * len(self.words)))
                for i in range(self.hashes)]

    def holds(self, key: Column) -> Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        return reduce(Column.__and__, [F.getbit(F.element_at(words, (F.shiftright(p, 6) + 1).cast("int")),
                                                p.bitwiseAND(63).cast("int")) == 1 for p in self.positions(key)])


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, URL, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def rule_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The host suffixes and path beginnings of a URL that a rule of some shape (labels, path length) could name."""
    return F.array_distinct(F.array(*[F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length))
                                      for labels, length in shapes]))


def _filter(keys: DataFrame, number: int, error: float) -> Level:
    """A Bloom filter of the keys; only its non-zero words reach the driver."""
    n = max(1, keys.count())
    size = max(1, math.ceil(-n * math.log(error) / math.log(2) ** 2 / 64))
    empty = Level(number, max(1, round(-math.log2(error))), (0,) * size)
    at = keys.select(F.explode(F.array(*empty.positions(F.col("key")))).alias("at"))
    words = (at.groupBy(F.shiftright("at", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).collect())
    filled = {r["word"]: r["bits"] for r in words}
    return Level(number, empty.hashes, tuple(filled.get(i, 0) for i in range(size)))


def build_cascade(listed: DataFrame, universe: DataFrame, distinct: int) -> list[Level]:
    """Levels that tell listed from other keys without error on ``universe``.

    Both have one column, ``key``; ``distinct`` is about how many keys the
    universe has. It sets level 0 so that it lets through about as many unlisted
    keys as there are listed ones. The filters' size thus follows the rules and,
    by a logarithm, the corpus.
    """
    rules = max(1, listed.count())
    levels = [_filter(listed, 0, min(0.5, rules / max(distinct, 1)))]
    inside = listed
    outside = written(universe.where(levels[0].holds(F.col("key"))).distinct().join(listed, "key", "left_anti"), "passed")
    while not outside.isEmpty():
        levels.append(_filter(outside, len(levels), 0.5))
        inside, outside = outside, written(inside.where(levels[-1].holds(F.col("key"))), "passed")
    return levels


def is_listed(key: Column, levels: list[Level]) -> Column:
    """Whether the cascade holds a key: the first level to reject it is odd, or none does and their number is odd."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        answer = F.when(level.holds(key), answer).otherwise(F.lit(level.number % 2 == 1))
    return answer


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every page by the longest rule that fits.

    ``rules`` has (host, path, verdict), verdict being ``allow`` or ``block``. A
    rule fits its host and all subdomains if the URL's path begins with the
    rule's. Of equally long rules the one greater as text wins, and of
    equal rules ``block``. Where none fits, rule is null and the verdict is
    ``default``; so it is for null URLs and for texts without ``://``. Columns of
    ``pages`` with the added names are replaced.
    """
    rules = written(rules.where("host is not null and path is not null and verdict is not null")
                    .select("host", "path", "verdict").distinct(), "url-rules")
    host, path = url_parts(F.col("url"))
    base = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    shapes = [tuple(r) for r in rules.select(F.size(F.split("host", r"\.")), F.length("path")).distinct().collect()]
    if not shapes:
        return base.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = rule_keys(F.col("host"), F.col("path"), sorted(shapes))
    universe = base.select(F.explode(keys).alias("key"))
    distinct = universe.agg(F.approx_count_distinct("key")).first()[0]
    held = {v: build_cascade(rules.where(F.col("verdict") == v).select(F.concat("host", "path").alias("key")).distinct(),
                             universe, distinct) for v in ("allow", "block")}
    found = F.array_max(F.filter(F.transform(keys, lambda k: F.struct(
        F.length(k).alias("length"), k.alias("rule"),
        F.when(is_listed(k, held["block"]), "block").when(is_listed(k, held["allow"]), "allow").alias("verdict"))),
        lambda r: r["verdict"].isNotNull()))
    return (base.withColumn("_found", found)
            .withColumns({"rule": F.col("_found.rule"), "verdict": F.coalesce("_found.verdict", F.lit(default))})
            .drop("_found"))
