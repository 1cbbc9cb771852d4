"""URL rules against a plain matcher, and their cost with many query names. All URLs are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from roadlens.llm import url_rules


def _urls(names, count=300):
    pick, out = random.Random(2), []
    for k in range(count):
        part = pick.choice(("casino", "news", "shop", "blog"))
        query = "&".join(f"{n}={k}" for n in names if pick.random() < 0.97 or n == names[0])
        out.append((f"http://s{k % 9}.net/{part}/{'x' if k % 3 else 'y'}?{query}", "block" if part == "casino" or (part == "shop" and k % 3 == 0) else "allow"))
    return out


def _tokens(url):
    host, path, query = re.match(r"[^:]*://([^/?#]*)([^?#]*)(?:\?([^#]*))?", url).groups()
    return {f"host:{h}" for h in host.split(".")} | {f"path:{p}" for p in path.split("/") if p} | {f"query:{q.split('=')[0]}" for q in (query or "").split("&") if q}


def test_verdicts_equal_a_plain_matcher(spark):
    labelled = spark.createDataFrame(_urls(["id", "page"]), "url string, verdict string")
    rules = url_rules.mine_rules(labelled, 0.005, 0.9)
    assert {frozenset(r["tokens"]) for r in rules} >= {frozenset({"path:casino"}), frozenset({"path:news"}), frozenset({"path:shop", "path:y"})}
    new = [u for u, _ in _urls(["id", "other"], 80)] + ["http://a.org/shop/y", "http://s1.net/", "http://q.com/casino"]
    got = url_rules.judge(spark.createDataFrame([(u,) for u in new], "url string"), [], labelled)
    for r in got.collect():
        fits = [(x["confidence"], x["support"], x["verdict"]) for x in rules if set(x["tokens"]) <= _tokens(r.url)]
        assert r.verdict == (max(fits)[2] if fits else "allow"), r.url


def test_many_query_names_add_few_rules(spark):
    few, many = (url_rules.mine_rules(spark.createDataFrame(_urls([f"name{k}" for k in range(n)]), "url string, verdict string"), 0.005, 0.9) for n in (2, 20))
    casino = [r for r in many if r["tokens"] == ["path:casino"]]
    assert casino and casino[0]["confidence"] == 1
    assert len(many) < 20 * len(few)


def test_constant_query_names_count_as_one(spark):
    urls = spark.range(200).select(F.concat(F.lit("http://a.net/"), F.expr("IF(id % 2 = 0, 'good', 'bad')"), F.lit("/?" + "&".join(f"n{k}=1" for k in range(25)))).alias("url"), F.expr("IF(id % 2 = 0, 'allow', 'block')").alias("verdict"))
    assert {(*r["tokens"], r["verdict"]) for r in url_rules.mine_rules(urls, 0.005, 0.9)} == {("path:good", "allow"), ("path:bad", "block")}
    assert url_rules.mine_rules(urls.limit(0), 0.005, 0.9) == []
