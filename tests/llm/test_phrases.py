"""Phrases found best-first against a count of every phrase. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from roadlens.llm import phrases


def _expected(rows, count, least=10):
    """The result by counting everything."""
    found, words = Counter(), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            parts = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(parts)
            found.update((lang or "und", *parts[k : k + m]) for m in (1, 2, 3) for k in range(len(parts) - m + 1))
    out = {}
    common = {p: a for p, a in found.items() if a >= least and len(p) > 2}
    around = Counter()
    for (lang, *w), a in common.items():
        if len(w) == 3:
            for inner in ((lang, *w[:2]), (lang, *w[1:])):
                around[inner] = max(around[inner], a)
    for (lang, *w), a in common.items():
        if len(w) == 2 and 100 * around[lang, *w] >= 50 * a:
            continue
        cuts = [(10**6 * a * a // (found[lang, *w[:k]] * found[lang, *w[k:]]), k, found[lang, *w[:k]], found[lang, *w[k:]]) for k in range(1, len(w))]
        score, _, l, r = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), l, r))
    return {(lang, k + 1, p.decode(), -a, l, r, words[lang], -s) for lang, own in out.items() for k, (s, a, p, l, r) in enumerate(sorted(own)[:count])}


@pytest.mark.parametrize("count", [1, 7, 60, 5000])
def test_equals_a_count_of_every_phrase(spark, count):
    """Common words, fixed phrases of two and three words, repeated rows and odd texts; small counts make the floor fall several times."""
    pick = random.Random(3)
    fixed = [[f"x{k}", f"y{k % 7}", f"z{k % 5}"][: 2 + k % 2] for k in range(40)]
    rows = [(None, "aa"), ("", "aa"), (" \t\n", None), ("lone", "zz"), ("É é É é " * 12, None), ("a  B\tc. a b\vc " * 11, "bb"), ("w " * 5000, "cc")]
    for k in range(500):
        parts = [w for _ in range(30) for w in (fixed[int(pick.random() ** 2 * 40)] if pick.random() < 0.3 else [f"w{int(pick.random() ** 3 * 60)}"])]
        rows.append((pick.choice([" ", "  "]).join(parts[:20]) + pick.choice([" ", ", ", "\n"]) + " ".join(parts[20:]), ("aa", "bb", None)[k % 3]))
    rows += rows[:20]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n int, phrase string")
    got = phrases.collocations(docs, count=count)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in got.collect()} == _expected(rows, count)


def test_scores_stay_exact_beyond_64_bits(spark):
    a, l, r = 3 * 10**13 + 1, 7 * 10**13 + 3, 5 * 10**13 + 9
    got = spark.createDataFrame([(a, l, r)], "a bigint, l bigint, r bigint").select(phrases.score("a", "l", "r")).first()[0]
    assert got == 10**6 * a * a // (l * r)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
