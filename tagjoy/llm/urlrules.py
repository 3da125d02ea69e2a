"""Judge urls by nested allow and block rules.

A rule has a host and a path.  It fits the host and all its subdomains, where the
url's path starts with the rule's; of several the longest decides.  Written back to
front (``com.example.www.``), a host and its subdomains form one interval of keys.
So urls and rules are sorted together by key, and one sweep meets each rule before
the urls under it.  A stack holds the rules whose interval is still open; they are
nested, since the intervals of two hosts never overlap in part.

The keys are cut into blocks of about equal size by a bounded sample.  Urls of one
host are further ordered by a hash, so a host with a third of all urls spreads over
many blocks, and a rule goes to every block that its interval reaches into.
"""

from __future__ import annotations

import string
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Above every character of a host key.
LAST = "\U0010FFFF"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each followed by a dot; empty for no host."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", id_column: str = "page_id",
               url_column: str = "url", blocks: int | None = None) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``); ``rule`` is
    the deciding one's host and path, or null, and then ``otherwise`` is the verdict.
    Of rules that are equally long the one with the longer host decides, and of equal
    rules one that blocks.  A rule without host or path fits as if that were empty:
    any host, or any path.  A url that is null or has no ``://`` has neither host nor path.
    ``blocks`` defaults to two for each shuffle partition.
    """
    spark = pages.sparkSession
    blocks = blocks or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    url = F.col(url_column)
    pages = pages.select(F.col(id_column).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"),
                         F.xxhash64(id_column, url_column).alias("salt")).withColumn("key", host_key(F.col("host")))
    rules = rules.select(*(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("host", "path", "verdict")))
    rules = rules.withColumn("key", host_key(F.col("host")))
    cuts = _cuts(pages.select("key", "salt").unionByName(rules.select("key", F.xxhash64("path").alias("salt"))), blocks)

    block_of = F.udf(lambda key, salt: bisect_right(cuts, (key, salt)), "int")
    blocks_of = F.udf(lambda key: [*range(bisect_left(cuts, (key, -2**63)), bisect_right(cuts, (key + LAST, 0)) + 1)],
                      "array<int>")
    return (
        pages.withColumn("block", block_of("key", "salt")).groupBy("block")
        .cogroup(rules.withColumn("block", F.explode(blocks_of("key"))).groupBy("block"))
        .applyInArrow(lambda urls, rules: _sweep(urls, rules, otherwise),
                      f"page_id {dict(pages.dtypes)['page_id']}, host string, path string, rule string, verdict string")
    )


def _cuts(keys: DataFrame, blocks: int) -> list[tuple[str, int]]:
    """Keys that part all keys into blocks of about equal size, from some 20 sampled ones a block."""
    share = min(1.0, 20 * blocks / max(1, keys.count()))
    sample = sorted(tuple(row) for row in keys.sample(share, seed=1).collect())
    return [sample[i * len(sample) // blocks] for i in range(1, blocks)] if sample else []


class OpenRules:
    """Rules of one host by path."""

    def __init__(self, key: str):
        self.key = key
        self.by_path: dict[str, tuple[str, str]] = {}
        self.sizes: list[int] = []

    def add(self, host: str, path: str, verdict: str) -> None:
        if path not in self.by_path or verdict == "block":
            self.by_path[path] = (host + path, verdict)
            self.sizes = sorted({*self.sizes, len(path)}, reverse=True)

    def longest(self, path: str) -> tuple[str, str] | None:
        return next((x for size in self.sizes if size <= len(path) and (x := self.by_path.get(path[:size]))), None)


def _sweep(urls: pa.Table, rules: pa.Table, otherwise: str) -> pa.Table:
    urls = urls.sort_by("key")
    coming = iter(rules.sort_by([("key", "ascending"), ("path", "ascending")]).to_pylist())
    rule = next(coming, None)
    stack: list[OpenRules] = []
    names, verdicts = [], []
    for key, path in zip(urls["key"].to_pylist(), urls["path"].to_pylist()):
        while rule and _order(rule["key"]) <= _order(key):
            _close(stack, rule["key"])
            if not stack or stack[-1].key != rule["key"]:
                stack.append(OpenRules(rule["key"]))
            stack[-1].add(rule["host"], rule["path"], rule["verdict"])
            rule = next(coming, None)
        _close(stack, key)
        # The deepest host comes first, so it wins a tie.
        found = [x for opened in reversed(stack) if (x := opened.longest(path))]
        name, verdict = max(found, key=lambda x: len(x[0]), default=(None, otherwise))
        names.append(name)
        verdicts.append(verdict)
    return pa.table({"page_id": urls["page_id"], "host": urls["host"], "path": urls["path"],
                     "rule": pa.array(names, pa.string()), "verdict": pa.array(verdicts, pa.string())})


def _order(key: str) -> bytes:
    """Arrow sorts texts by their bytes."""
    return key.encode()


def _close(stack: list[OpenRules], key: str) -> None:
    while stack and not key.startswith(stack[-1].key):
        stack.pop()
