"""Judging page addresses against host and path rules with a Bloom filter cascade.

The first level of a cascade is a Bloom filter of the listed keys.  The keys of
the corpus that pass it by mistake fill the second level, the listed keys that
pass that one by mistake the third, and so on until no mistake is left.  As the
levels are built against every key that the corpus has, membership is exact for
all of them, and a lookup needs no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import ascii_lower, bind, free_name, stored

# Filters of at most 2 MB go to every executor inside the query; a larger list of rules is joined instead.
MAX_FILTER_BITS = 1 << 24
# Share of foreign keys that pass a level after the first.
LATER_ERROR = 0.01


@dataclass(frozen=True)
class Level:
    """A Bloom filter; ``bits`` is a constant array of 64-bit words."""

    bits: Column
    size: int
    hashes: int
    seed: int

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(i)), F.lit(self.size)) for i in range(self.hashes)]

    def holds(self, words: Column, key: Column) -> Column:
        found = F.lit(True)
        for p in self.positions(key):
            found = found & (F.getbit(F.get(words, F.floor(p / 64).cast("int")), p % 64) == 1)
        return found


def filter_size(keys: int, error: float) -> tuple[int, int]:
    """Bits and hash functions of a Bloom filter with the given error."""
    bits = max(64, math.ceil(-keys * math.log(error) / math.log(2) ** 2))
    return math.ceil(bits / 64) * 64, max(1, round(bits / max(keys, 1) * math.log(2)) if keys else 1)


def _level(keys: DataFrame, n: int, error: float, seed: int) -> Level:
    size, hashes = filter_size(n, error)
    hashes = min(hashes, 24)
    level = Level(F.array(), size, hashes, seed)
    spots = keys.select(F.explode(F.array(*level.positions(F.col("key")))).alias("p"))
    words = spots.select(F.floor(F.col("p") / 64).alias("word"), F.expr("shiftleft(1L, cast(p % 64 as int))").alias("bits"))
    blank = keys.sparkSession.range(size // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    each = words.unionByName(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    # As many rows as the filter has words, whatever the number of keys.
    text = ",".join(str(r.bits) for r in sorted(each.collect()))
    return Level(F.split(F.lit(text), ",").cast("array<bigint>"), size, hashes, seed)


@dataclass(frozen=True)
class Cascade:
    levels: tuple[Level, ...]

    def filters(self) -> Column:
        """The bits of all levels, for ``contains``."""
        return F.struct(*(level.bits.alias(f"b{i}") for i, level in enumerate(self.levels)), F.lit(0).alias("end"))

    def contains(self, filters: Column, key: Column) -> Column:
        # Levels hold listed and unlisted keys in turn, so the first level without the key decides.
        answer = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            answer = F.when(level.holds(filters[f"b{i}"], key), answer).otherwise(F.lit(i % 2 == 1))
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that is exact for every key in ``listed`` or ``universe`` (column ``key``, repeats allowed)."""
    listed = stored(listed.select("key").filter("key IS NOT NULL").distinct(), "listed-keys")
    n, everything = listed.count(), universe.count()
    if n == 0:
        return Cascade(())
    # So few foreign keys pass the first level that the second is no larger than it.
    first = _level(listed, n, min(0.5, max(1e-7, n / max(everything, 1))), seed=0)
    levels = [first]

    def passing(keys: DataFrame, level: Level) -> DataFrame:
        return keys.filter(bind(level.bits, lambda bits: level.holds(bits, F.col("key"))))

    inside = listed
    outside = stored(passing(universe.select("key"), first).distinct().join(listed, "key", "left_anti"), "false-positives")
    while (wrong := outside.count()) > 0:
        levels.append(_level(outside, wrong, LATER_ERROR, seed=len(levels)))
        inside, outside = outside, stored(passing(inside, levels[-1]), "false-positives")
    return Cascade(tuple(levels))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for NULL or an address without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = [F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2)]
    return ascii_lower(part[0]), part[1]


def _rule_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """All rules of the given shapes (host labels, path length) that would fit the address."""
    if not shapes:
        return F.array().cast("array<string>")
    every = F.array(*(F.struct(F.lit(a).alias("labels"), F.lit(b).alias("chars")) for a, b in shapes))
    fitting = F.filter(every, lambda s: (host != "") & (F.length(path) >= s["chars"]))
    return F.array_distinct(
        F.transform(
            fitting,
            lambda s: F.concat(
                F.call_function("substring_index", host, F.lit("."), -s["labels"]), F.substring(path, F.lit(1), s["chars"])
            ),
        )
    )


def _longest(keys: Column) -> Column:
    return F.array_max(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))["key"]


def judge_urls(
    pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow", max_bits: int = MAX_FILTER_BITS
) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    ``rules`` has ``rule``, a host and the start of a path such as
    ``example.com/en/``, and ``verdict``, block or allow.  A rule fits its host
    and all subdomains.  The longest fitting rule decides; without one the
    verdict is ``default``.  A rule listed with both verdicts blocks.  Repeated
    pages give repeated rows.
    """
    rules = stored(
        rules.filter("rule IS NOT NULL").groupBy("rule").agg(F.max("verdict").alias("verdict")), "url-rules"
    )
    shape = rules.select(
        F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"),
        (F.length("rule") - F.length(F.substring_index("rule", "/", 1))).alias("chars"),
    )
    # Host names have at most 127 labels and rule paths are short, so there are few shapes.
    shapes = sorted(tuple(r) for r in shape.distinct().collect())
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(key).alias("page_id"), host.alias("host"), path.alias("path"))
    keyed = parts.withColumn("keys", _rule_keys(F.col("host"), F.col("path"), shapes))
    if filter_size(rules.count(), 1e-7)[0] > max_bits:
        return _judge_by_join(keyed, rules, default)

    universe = keyed.select(F.explode("keys").alias("key"))
    listed = rules.select(F.col("rule").alias("key"), "verdict")
    all_rules = build_cascade(listed, universe)
    blocking = build_cascade(listed.filter("verdict = 'block'"), listed.select("key"))
    fitting = bind(all_rules.filters(), lambda f: F.filter("keys", lambda k: all_rules.contains(f, k)))
    found = keyed.withColumn("rule", _longest(fitting))
    blocked = bind(blocking.filters(), lambda f: blocking.contains(f, F.col("rule")))
    verdict = F.when(F.col("rule").isNull(), default).when(blocked, "block").otherwise("allow")
    return found.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def _judge_by_join(keyed: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    """The same verdicts for a list of rules that is too large to send to every executor."""
    row = free_name(keyed, "_row")
    numbered = stored(keyed.withColumn(row, F.expr("uuid()")), "judged-pages")
    fitting = numbered.select(row, F.explode("keys").alias("rule")).join(rules, "rule")
    best = fitting.groupBy(row).agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
    return numbered.join(best, row, "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
