"""Judge URLs by given rules and by association rules mined from labelled URLs.

A URL is a set of tokens: the labels of its host, its path segments and the
names in its query string. FP-growth finds the token sets that often come with
a verdict; a set becomes a rule if enough URLs hold it and nearly all of them
have that verdict. Rules are matched through an inverted index: each is listed
under one of its tokens, so a URL is compared only with rules that share a
token with it. Everything runs on Spark's own functions.

Defined cases: a null URL, or one without ``://``, has an empty host and path
and no tokens, and gets the default verdict. Without labelled URLs no rule is
mined. Rows are kept as they are, repeated ones too. Result columns replace
columns of the same name.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


class PrefixRule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _tokens(url: Column) -> Column:
    """Distinct tokens of a URL; the prefix says which part each comes from."""
    query = F.coalesce(F.regexp_extract(url, _URL, 3), F.lit(""))
    parts = (
        F.transform(F.split(host_of(url), r"\."), lambda t: F.when(t != "", F.concat(F.lit("host:"), t))),
        F.transform(F.split(path_of(url), "/"), lambda t: F.when(t != "", F.concat(F.lit("path:"), t))),
        F.transform(F.split(query, "&"), lambda t: F.when(t != "", F.concat(F.lit("query:"), F.substring_index(t, "=", 1)))),
    )
    return F.array_compact(F.array_distinct(F.concat(*parts)))


def _index(rules: dict[str, list[dict]], kind: str) -> Column:
    """The inverted index as a constant: token to the rules listed under it."""
    return F.from_json(F.lit(json.dumps(rules)), f"map<string, array<struct<{kind}>>>")


def _listed(index: Column, tokens: Column) -> Column:
    """The rules that the index lists under any of the tokens."""
    return F.flatten(F.array_compact(F.transform(tokens, lambda t: F.try_element_at(index, t))))


def prefix_rule(url: Column, rules: Sequence[PrefixRule]) -> Column:
    """The rule with the longest host and path that fits the URL, as struct (size, host_size, rule, verdict), or null."""
    by_host: dict[str, list[dict]] = {}
    for host, path, verdict in rules:
        by_host.setdefault(host, []).append({"size": len(host + path), "host_size": len(host), "rule": host + path, "verdict": verdict, "path": path})
    labels = F.split(host_of(url), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    listed = _listed(_index(by_host, "size int, host_size int, rule string, verdict string, path string"), suffixes)
    return F.array_max(F.filter(listed, lambda r: F.startswith(path_of(url), r["path"])))


def _telling_tokens(baskets: DataFrame, min_support: float) -> list[str]:
    """Frequent tokens of ``baskets`` (tokens, verdict), those that shift the verdict most first.

    Of tokens that always stand together, one is enough: they have equal counts
    and equal sums of the hashes of their rows.
    """
    shares = {r["verdict"]: r["count"] for r in baskets.groupBy("verdict").count().collect()}
    row = F.xxhash64(F.monotonically_increasing_id()).cast("decimal(20, 0)")
    each = baskets.select(row.alias("row"), "verdict", F.explode("tokens").alias("token"))
    counts = [F.count_if(F.col("verdict") == v).alias(f"n{k}") for k, v in enumerate(shares)]
    found = each.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.sum("row").alias("rows"), *counts)
    groups: dict[tuple, tuple] = {}
    for r in found.where(F.col("n") >= min_support * sum(shares.values())).collect():
        shift = max(r[f"n{k}"] / r["n"] / share for k, share in enumerate(shares.values()))
        one = (-shift, -r["n"], r["token"])
        groups[r["n"], r["rows"]] = min(one, groups.get((r["n"], r["rows"]), one))
    return [token for _, _, token in sorted(groups.values())]


def _needed(rules: list[dict]) -> list[dict]:
    """Rules that can win: where another needs fewer tokens and is at least as sure and as common, it always wins."""
    known = {tuple(r["tokens"]): (r["confidence"], r["support"]) for r in rules}

    def beaten(rule: dict) -> bool:
        own, rank = rule["tokens"], (rule["confidence"], rule["support"])
        return any(known.get(part, (0, 0)) >= rank for size in range(1, len(own)) for part in combinations(own, size))

    return [r for r in rules if not beaten(r)]


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float, tokens_per_url: int = 8, sample_rows: int = 200_000) -> list[dict]:
    """Token sets of ``labelled`` (url, verdict) that decide the verdict.

    Rules are learned from about ``sample_rows`` URLs, each of which stands for
    the ``tokens_per_url`` of its frequent tokens that shift the verdict most.
    So there are at most 2 ** tokens_per_url / min_support rules, whatever the
    number of URLs and however many names their queries have.
    """
    baskets = labelled.select(_tokens(F.col("url")).alias("tokens"), "verdict").where("tokens IS NOT NULL AND verdict IS NOT NULL")
    baskets = baskets.where(F.rand(5) < sample_rows / max(1, baskets.count())).checkpoint()
    order = {token: {"place": k, "token": token} for k, token in enumerate(_telling_tokens(baskets, min_support))}
    places = F.from_json(F.lit(json.dumps(order)), "map<string, struct<place int, token string>>")
    best = F.slice(F.array_sort(F.array_compact(F.transform("tokens", lambda t: F.try_element_at(places, t)))), 1, tokens_per_url)
    items = baskets.select(F.concat(best["token"], F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    found = model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit("verdict:"))).collect()
    return _needed([{"confidence": r.confidence, "support": r.support, "verdict": r.consequent[0].removeprefix("verdict:"), "tokens": sorted(r.antecedent)} for r in found])


def judge(
    pages: DataFrame, rules: Sequence[PrefixRule], labelled: DataFrame | None = None, min_support: float = 0.005, min_confidence: float = 0.9, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``.

    A given rule decides where one fits; elsewhere the mined rule with the
    highest confidence, then support. ``labelled`` holds (url, verdict) rows to
    mine; without it, the URLs that the given rules decide are the labels.
    """
    url = F.col("url")
    pages = pages.withColumns({"host": host_of(url), "path": path_of(url), "_given": prefix_rule(url, rules)})
    if labelled is None:
        labelled = pages.where("_given IS NOT NULL").select("url", F.col("_given.verdict").alias("verdict"))
    by_token: dict[str, list[dict]] = {}
    for rule in mine_rules(labelled, min_support, min_confidence):
        by_token.setdefault(rule["tokens"][-1], []).append(rule)
    tokens = _tokens(url)
    listed = _listed(_index(by_token, "confidence double, support double, verdict string, tokens array<string>"), tokens)
    mined = F.array_max(F.filter(listed, lambda r: F.size(F.array_except(r["tokens"], tokens)) == 0))
    verdict = F.coalesce(F.col("_given.verdict"), mined["verdict"], F.lit(default))
    return pages.withColumns({"rule": F.col("_given.rule"), "verdict": verdict}).drop("_given")
