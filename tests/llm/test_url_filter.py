"""URL verdicts against trying every rule on every URL."""

from __future__ import annotations

import re

from tessera.llm.url_filter import judge_urls

RULES = [
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"),
    ("block", "com", "/de/"), ("block", "b.com", "/fr/x/y"), ("allow", "b.com", "/fr//"), ("block", "com", "/fr/xy"),
]
URLS = [
    None, "", "no scheme", "http://", "https://Example.ORG", "https://example.org/es/a", "https://sub.example.org/es/?q=/fr/",
    "https://notexample.org/es/a", "https://example.org/en/12", "https://example.org/en/2", "http://b.com/fr/x/yz", "http://b.com/fr/x",
    "http://b.com/fr//a", "http://c.com/fr/xyz/a", "http://com/de/", "http://a.com/de", "x://b.com?u=/fr/#f", "http://u@b.com:80/fr/",
    "http://a.net/x://b.com/fr/", "http://example.org./es/", "http://.org/\n/es/", "http://É.org/" + "a/" * 20000,
]  # invented


def expected(url: str | None) -> tuple:
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups() if url and "://" in url else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    _, rule, verdict = max(((len(h.split(".")), len(p)), h + p, v) for v, h, p in fits) if fits else (0, None, "allow")
    return host, path, rule, verdict


def test_verdicts_equal_trying_all_rules(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS * 2)], "page_id int, url string, host string")
    found = judge_urls(pages, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [expected(u) for u in URLS * 2]


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "url string"), RULES).collect() == []
