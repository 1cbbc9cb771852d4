"""The automaton against plain edit distances, and the bound on what is learned from. All texts are made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa

from roadlens.llm import toxicity
from roadlens.llm.tokens import ALPHANUMERIC, split_words


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_found_words_equal_edit_distances():
    pick = random.Random(1)
    word = lambda low, high: "".join(pick.choices("abcdé", k=pick.randint(low, high)))
    terms = sorted({(word(4, 8), pick.random() < 0.2) for _ in range(60)})
    texts = [word(1, 10) for _ in range(4000)] + ["", "a" * 500]
    exact, near, of = toxicity.Lexicon(terms).find(split_words(pa.array([t or "-" for t in texts]), ALPHANUMERIC))
    texts = [t for t in texts if t]  # a sign is no word
    long = [len(t.encode()) >= toxicity.SHORTEST for t in texts]
    spelled = {k for k, t in enumerate(texts) if long[k] and any(t.startswith(term) if begins else t == term for term, begins in terms)}
    assert set(exact.tolist()) == spelled
    assert set(zip(near.tolist(), of.tolist(), strict=True)) == {
        (k, j) for k, t in enumerate(texts) if long[k] and k not in spelled for j, (term, begins) in enumerate(terms) if not begins and len(term) >= toxicity.SHORTEST_MISSPELLED and _one_edit(t, term)}


def test_long_texts_do_not_crowd_out_the_rest(spark, monkeypatch):
    rows = [(k, "fine words " * 4 + ("numbskull" if k % 2 else "here") + (" more" * 50_000 if k % 10 == 0 else "")) for k in range(200)]
    docs, labels = spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id bigint, toxic int")
    sizes = []
    monkeypatch.setattr(toxicity, "Model", lambda texts, toxic: sizes.append((len(texts), texts.nbytes)))
    toxicity.learn(docs, labels, most_bytes=50_000_000)
    toxicity.learn(docs, labels, most_bytes=6_000)
    toxicity.learn(docs.limit(0), labels)
    assert [n for n, _ in sizes] == [200, sizes[1][0], 0] and 50 < sizes[1][0] < 180 and sizes[1][1] < 8_000
