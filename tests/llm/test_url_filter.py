"""Web address rules against a plain reading of them."""

from __future__ import annotations

import random
import re

from riskframe.llm.url_filter import judge

RULES = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("B.a.com", "/x/y", "allow"), ("net", "", "block"),
         ("c.net", "/q", "allow"), ("c.net", "/q", "block"), (None, "/", "block"), ("a.com", None, "allow"), (".org", "/", "block")]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h.count("."), h.lower() + p, v) for h, p, v in RULES if h and p is not None
            and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_longest_fitting_rule_decides(spark):
    random.seed(5)
    parts = ["a", "B", "c", "com", "net", "org", "x", "y", "q", ".", ".", "/", "/", "?", "#", "://", "é", ""]
    urls = ["http://" + "".join(random.choices(parts, k=random.randint(0, 9))) for _ in range(800)]
    urls += [None, "", "a.com/x/", "http://b.a.com/x/y?z", "http://b.a.com/x/y?z", "x\n://a.com/x/", "http://..org/", "://com/" + "a/" * 5000]
    rows = [(i, url, "kept", "gone") for i, url in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id int, url string, host string, judged string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judge(pages, rules).collect()
    assert len(found) == len(urls) and {r["host"] for r in found} == {"kept"}
    assert {r["page_id"]: tuple(r["judged"]) for r in found} == {i: plain(url) for i, url in enumerate(urls)}


def test_empty_tables(spark):
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge(pages.limit(0), rules).count() == 0
    assert judge(pages, rules.limit(0), default="block").select("judged.*").collect() == [("a.com", "/", None, "block")]


def test_runs_without_python_workers(spark):
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    plan = judge(pages, rules)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
