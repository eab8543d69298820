"""Allow and block rules for URLs, applied by a sort-merge range join.

A host written backwards (``org.example.www.``) starts with the key of every domain above
it, so a rule covers one interval of the sorted keys.  Intervals either nest or lie apart.
URLs and rules are cut into key ranges, each rule going to all ranges that its interval
touches, and sorted; one sweep over a range keeps the rules around the current key on a stack.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST = "\U0010ffff"
SAMPLES_PER_RANGE = 50


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty when it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^?#]*)", 1)
    return ascii_lower(F.regexp_extract(rest, r"^([^/]*)", 1)), F.regexp_extract(rest, r"^[^/]*((?s:.*))$", 1)


def reversed_host(host: Column) -> Column:
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


class RuleStack:
    """The rules whose domains hold the current key, outermost first.  A level keeps its
    rules by path, and is asked once for each length that its paths have."""

    def __init__(self):
        self.levels: list[tuple[str, dict[str, tuple[str, str]], set[int]]] = []

    def move_to(self, key: str) -> None:
        while self.levels and not key.startswith(self.levels[-1][0]):
            self.levels.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        self.move_to(key)
        if not self.levels or self.levels[-1][0] != key:
            self.levels.append((key, {}, set()))
        _, rules, lengths = self.levels[-1]
        lengths.add(len(path))
        if path not in rules or verdict == "block":
            rules[path] = (rule, verdict)

    def longest(self, path: str) -> tuple[str | None, str | None]:
        best: tuple[str | None, str | None] = (None, None)
        for _, rules, lengths in self.levels:
            for length in lengths:
                found = rules.get(path[:length])
                if found and len(found[0]) >= len(best[0] or ""):
                    best = found
        return best


def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Judge the URLs of sorted ranges.  The stack is carried from batch to batch."""
    stack, current = RuleStack(), None
    for batch in batches:
        found = []
        for part, key, path, rule, verdict in zip(batch["part"], batch["key"], batch["path"], batch["rule"], batch["verdict"]):
            if part != current:
                stack, current = RuleStack(), part
            if rule is not None:
                stack.add(key, path, rule, verdict)
                found.append((None, None))
            else:
                stack.move_to(key.partition("\0")[0])
                found.append(stack.longest(path))
        urls = batch["rule"].isna()
        out = batch[["page_id", "host", "path"]].assign(rule=[f[0] for f in found], verdict=[f[1] for f in found])
        yield out[urls]


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``
    (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all hosts
    below it when the URL's path starts with the rule's.  The longest rule wins (of equally
    long ones the one with the longer host; of repeated ones ``block``).  Without a rule
    ``rule`` is null and the verdict is ``default``.  A rule with a null column is ignored.
    """
    spark = pages.sparkSession
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    # A hash of the id follows the host, so the rows of one very common host can be cut too.
    urls = urls.withColumn("key", F.concat(reversed_host(F.col("host")), F.lit("\0"), F.hex(F.xxhash64("page_id"))))

    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = sorted(r[0] for r in urls.select("key", F.xxhash64("page_id").alias("h")).orderBy("h")
                  .limit(SAMPLES_PER_RANGE * ranges).select("key").collect())
    cuts = keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return key.map(lambda k: bisect_right(cuts, k)).astype("int32")

    rules = (rules.where("host is not null and path is not null and verdict is not null")
             .select(reversed_host(F.col("host")).alias("key"), "path", F.concat("host", "path").alias("rule"), "verdict"))
    rules = (rules.withColumns({"low": range_of("key"), "high": range_of(F.concat("key", F.lit(LAST)))})
             .select(F.explode(F.sequence("low", "high")).alias("part"), "key", "path", "rule", "verdict"))
    urls = urls.withColumn("part", range_of("key"))
    ordered = (urls.unionByName(rules, allowMissingColumns=True)
               .repartition(ranges, "part").sortWithinPartitions("part", "key"))
    judged = ordered.select("part", "key", "page_id", "host", "path", "rule", "verdict").mapInPandas(
        sweep, f"page_id {pages.schema['page_id'].dataType.simpleString()}, host string, path string, rule string, verdict string")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
