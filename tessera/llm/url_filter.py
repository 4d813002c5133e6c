"""Allow and block lists for URLs, matched in a trie of host labels and path segments.

Rules are stored under their host's labels from last to first (``org``,
``example``), then under the whole segments of their path. What follows a
path's last slash is a prefix of the next segment. A lookup walks down once per
URL and keeps the deepest rule it passes, so a longer rule overrides a shorter
one whether it allows or blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import read_table

#: (verdict, host, path prefix)
CRAWL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: Key of an empty segment; the key "" holds the rules that end at a node.
_EMPTY = "//"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlTrie:
    """Longest-match lookup: more host labels first, then the longer path."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.hosts: dict = {}
        for verdict, host, path in rules:
            node = self.hosts
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            *segments, rest = path.split("/")
            node = node.setdefault("/", {})  # no host label holds a slash
            for segment in segments:
                node = node.setdefault(segment or _EMPTY, {})
            node.setdefault("", []).append((rest, host + path, verdict))
            node[""].sort(key=lambda rule: -len(rule[0]))

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """(rule, verdict) of the longest rule that fits, or (None, None)."""
        node, best = self.hosts, (None, None)
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            best = self._longest_path(node.get("/", {}), path) or best
        return best

    @staticmethod
    def _longest_path(node: dict, path: str) -> tuple[str, str] | None:
        best, start = None, 0
        while True:
            best = next((rule[1:] for rule in node.get("", ()) if path.startswith(rule[0], start)), best)
            end = path.find("/", start)
            node = node.get(path[start:end] or _EMPTY) if end >= 0 else None
            if node is None:
                return best
            start = end + 1


def url_host(url: Column) -> Column:
    """Host of a URL in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """Path of a URL, from the slash after the host up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str, str]], url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """``pages`` with host, path, rule and verdict; columns of these names are replaced.

    A rule fits its host, all subdomains, and every path that starts with its
    own. URLs that no rule fits, nulls among them, get a null rule and
    ``default``. The trie is as large as the list of rules the caller holds.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(frames: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in frames:
            found = [trie.value.match(h, p) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    url = F.col(url_col)
    found = pages.withColumn("_found", judged(url_host(url), url_path(url)))
    return found.withColumns(
        {
            "host": url_host(url),
            "path": url_path(url),
            "rule": F.col("_found.rule"),
            "verdict": F.coalesce(F.col("_found.verdict"), F.lit(default)),
        }
    ).drop("_found")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages of the table ``pages`` the crawl rules let in."""
    return judge_urls(read_table(spark, tables, "pages"), CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")
