"""The training-data operators on small rows, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import os
import re
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadlens.llm import decontaminate, language, near, packing, repeats, topk, toxicity, url_rules, warc
from roadlens.llm.tokens import ALPHANUMERIC, split_words, text_buffer

WORDS = [f"w{k}" for k in range(300)]
DOCS = "doc_id bigint, text string, n_words string, grp int"


def _sentence(seed, count):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank, short and very long texts, exact and near copies, repeated rows and a missing id."""
    base, long = _sentence(1, 120), _sentence(2, 30_000)
    texts = [None, "", " \n\t", "one two", "one  TWO", base, base, base.replace(" ", "\n", 3), base + " tail", _sentence(3, 60) + " " + base[:200], long, long[5000:40000]]
    rows = [(k, t, "clash", 7) for k, t in enumerate(texts)] + [(5, base, "clash", 7), (None, base, "clash", 7)]
    return spark.createDataFrame(rows, DOCS)


def _windows(words, size):
    return [tuple(words[k : k + size]) for k in range(len(words) - size + 1)]


def test_repeats_equal_brute_force(docs):
    rows = [(r.doc_id if r.doc_id is not None else 10**9, (r.text or "").split()) for r in docs.collect()]
    first = {}
    for i, words in rows:
        for w in _windows(words, 13):
            first[w] = min(first.get(w, i), i)
    expected = []
    for i, words in rows:
        gone = {k + j for k, w in enumerate(_windows(words, 13)) if first[w] < i for j in range(13)}
        expected.append((i, len(words), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(r.doc_id if r.doc_id is not None else 10**9, r.n_words, " ".join((r.text or "").split())) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(expected)


def test_near_duplicates_equal_brute_force(docs):
    rows = docs.where("doc_id IS NOT NULL").distinct().collect()
    sets = {r.doc_id: set(_windows(w, 5)) or ({tuple(w)} if w else set()) for r in rows for w in [(r.text or "").lower().split()]}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near.link_near(docs)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got.collect() if r.doc_id is not None} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert got.count() == docs.count()


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 10)
    base = _sentence(4, 100).split()
    texts = [" ".join(base[:k] + ["x"] + base[k + 1 :]) for k in range(60)]
    got = near.link_near(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_benchmark_passages(spark, docs):
    passage = _sentence(1, 120).split()[50:60]
    items = spark.createDataFrame([(1, " ".join(passage).upper()), (1, None), (2, ""), (3, "one, two!"), (None, "one")], "item_id int, text string")
    found = {r.doc_id: r for r in decontaminate.find_passages(docs, items).collect()}
    assert found[5].hit_starts == [50] and found[5].hit_ends == [60] and found[5].hit_items == ["1"]
    assert found[3].hit_items == found[4].hit_items == ["3"]
    assert not found[0].hit_items and found[0].n_words == 0 and found[0].grp == 7


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_benchmark_passages_equal_a_plain_search(spark, broadcast):
    """Made-up texts of few different words, so that windows overlap, repeat and stand in several items."""
    rng, words = np.random.default_rng(5), ["a", "B", "c7", "é", "dd"]
    draw = lambda n: " ".join(rng.choice(words[: int(rng.integers(2, 6))], n))
    items = [(k, draw(int(rng.integers(0, 16)))) for k in range(25)] + [(3, draw(14)), (None, "a a"), (99, None)]
    texts = [draw(int(rng.integers(0, 90))) for _ in range(60)]
    texts += [f"x {items[5][1]}, {items[7][1]}!", None, "", " ?! ", *texts[:5], "q " * 3000 + items[9][1]]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def plain(text):
        own, hit, names = split(text), set(), set()
        for name, item in items:
            item = split(item)
            size = min(10, len(item))
            for k in range(len(item) - size + 1 if item and name is not None else 0):
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == item[k : k + size]:
                        hit.update(range(at, at + size))
                        names.add(str(name))
        return len(own), sorted(hit), sorted(names)

    docs = spark.createDataFrame([(k, text, "kept", 1) for k, text in enumerate(texts)], "id int, text string, digest string, hit_items int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        got = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(got) == len(texts)
    for r in got:
        assert r.digest == "kept" and all(a > b for a, b in zip(r.hit_starts[1:], r.hit_ends))
        assert (r.n_words, [k for a, b in zip(r.hit_starts, r.hit_ends) for k in range(a, b)], sorted(r.hit_items)) == plain(r.text)


def test_packing_round_trip(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(packing.cut_documents(docs.where("doc_id <> 5"), packing.read_vocabulary(path))).toPandas()
    encoder = tokenizers.Tokenizer.from_file(path)
    for r in docs.where("doc_id <> 5").collect():
        own = pieces[pieces.doc_id == r.doc_id].sort_values("piece")
        assert np.concatenate(own.ids.tolist()).tolist() == [*encoder.encode(r.text or "", add_special_tokens=False).ids, 2]
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= 1024


def test_plan_needs_as_few_sequences_as_possible():
    counts = np.zeros(11, np.int64)
    counts[[7, 6, 5, 4, 3]] = 2, 2, 2, 2, 2  # 7 + 3, 6 + 4 and 5 + 5 waste nothing
    fillings = packing.plan(counts)
    assert sum(times for times, _ in fillings) == 5 and all(sum(f) == 10 for _, f in fillings)
    assert packing.plan(np.zeros(11, np.int64)) == []


def test_token_ids_of_special_tokens_and_long_gaps():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, expected = packing.Encoder(packing.read_vocabulary(path)), tokenizers.Tokenizer.from_file(path)
    assert encoder.encode("a<|endoftext|>b") == [64, 50256, 65]
    for text in ("one <|endoftext|> two", " " * 1_000_000 + "word", "\n" * 999 + "word", "a\u3000" * 2000, "ab" * 5000):
        assert encoder.encode(text) == expected.encode(text, add_special_tokens=False).ids


def test_thousands_of_empty_texts_share_sequences(spark):
    texts = spark.createDataFrame([(k, None if k % 2 else "") for k in range(3000)], "doc_id bigint, text string")
    vocabulary = packing.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    places = {(r.sequence_id, r.offset) for r in packing.pack(packing.cut_documents(texts, vocabulary)).collect()}
    assert places == {(k // 1024, k % 1024) for k in range(3000)}


def test_top_rows_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(k, rng.integers(-9, 9, 8).tolist()) for k in range(700)] + [(700, None), (701, []), (None, [1] * 8), (0, None), (3, [9] * 8), (702, [4])]
    got = topk.top_rows(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>"), F.col("vec_id") % 100 == 0, 3)
    full = [(k, np.pad(v, (0, 8 - len(v)))) for k, v in rows if k is not None and v]
    expected = []
    for q, v in full:
        if q % 100 == 0:
            best = sorted((-int(v @ w), k) for k, w in full if k != q)[:3]
            expected += [(q, n + 1, k, -s) for n, (s, k) in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_warc_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ä", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://b", None), (4, "http://c", "ü" * 100_000), (None, "http://d", "x")]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"file://{tmp_path}", "page_id", "html")
    found = {r.record_key: r for r in warc.read_archives(archives).collect()}
    assert len(found) == 5 and found["4"].payload.decode() == "ü" * 100_000
    assert (found["1"].record_type, found["1"].refers_to, found["1"].payload_bytes) == ("revisit", "2", 11)
    assert found["3"].payload_bytes == 0 and found[None].record_type == "response"
    name = archives.first().archive.removeprefix("file://")
    data = open(name, "rb").read()
    with pytest.raises(ValueError, match="cut short"):
        list(warc.inflate([data[:-9]]))


def test_toxicity_catches_misspellings_and_leaves_quotations():
    clean = [_sentence(k, 40) for k in range(200)]
    toxic = [f"{_sentence(k, 10)} you numbskull {_sentence(k + 1, 10)} numbskull blockhead" for k in range(1000, 1100)]
    model = toxicity.Model(pa.array([*clean, *toxic]), np.repeat([0.0, 1.0], [200, 100]))
    texts = ["numbskul and blockhaed, numbskull", 'she wrote "numbskull blockhead numbskull" there', "w1 w2", "", None]
    assert (model.score(pa.array(texts)) >= 0.5).tolist() == [True, False, False, False, False]
    assert (toxicity.Model(pa.array(clean), np.zeros(200)).score(pa.array(clean)) < 0.5).all()


def test_terms_match_one_edit_at_every_letter():
    lexicon = toxicity.Lexicon([("numbskull", False), ("дурачок", False), ("clod", False), ("blockh", True)])

    def found(texts):
        words = split_words(pa.array(texts), ALPHANUMERIC)
        return {texts[words.row[k]] for part in lexicon.find(words)[:2] for k in part}

    for term, other in (("numbskull", "x"), ("дурачок", "ы"), ("numbskull", "é")):
        places = range(len(term))
        near = [term, *(term[:k] + other + term[k + 1 :] for k in places), *(term[:k] + term[k + 1 :] for k in places), *(term[:k] + other + term[k:] for k in [*places, len(term)])]
        assert found(near) == set(near)
    assert found(["CL0D", "blockhouse", "blockh"]) == {"CL0D", "blockhouse", "blockh"}
    assert not found(["clo", "clot", "xblockh", "umbskul", "xnumbskullx", "numbskullxx", "подарок", "numbksull", "", "numbskull" * 9])


def test_rare_terms_are_learned():
    """Made-up insults, each in 3 of 1500 toxic texts."""
    insults = ["".join(random.Random(k).choices("bcdfghjklm", k=12)) for k in range(500)]
    texts = pa.array([f"{_sentence(k, 9)} {insults[k % 500]}" for k in range(1500)] + [_sentence(k, 9) for k in range(1500)])
    assert {term for term, _ in toxicity.learn_terms(texts, np.repeat([1.0, 0.0], 1500))} == set(insults)


def test_language(spark):
    texts = {"aa": ["the cat and the other cat with them"] * 20, "bb": ["der hund und die andere katze mit ihnen"] * 20}
    model = language.CodeLengths(texts)
    assert np.allclose(np.exp2(-model.bits.astype(float)).sum(axis=1), 1, atol=1e-4)  # every context spends its whole chance
    rows = spark.createDataFrame([("the cat with them",), ("die katze und der hund",), ("123 ...",), ("",), (None,)], "text string")
    assert [r.lang_pred for r in language.name_language(rows, model).collect()] == ["aa", "bb", "und", "und", "und"]
    assert {r.lang_pred for r in language.name_language(rows, language.CodeLengths({})).collect()} == {"und"}


def test_many_languages_keep_long_contexts_and_rare_letters():
    """Made-up languages: some differ only in what follows three letters, others only in rare letters."""
    texts = {f"l{k:02}": ["".join(random.Random(k).choices([chr(c) for c in range(0x21, 0x7F)], k=5000))] for k in range(30)}
    texts |= {"x": ["xabc yabd "] * 50, "y": ["xabd yabc "] * 50, "p": ["\u1200\u1201 "] * 3, "q": ["\u1202\u1203 "] * 3}
    model = language.CodeLengths(texts)

    def measure(values):
        return model.measure(*text_buffer(pa.array(values)))

    samples = ["xabc yabd", "xabd yabc", "\u1200\u1201", "\u1202\u1203"]
    assert [model.languages[k] for k in measure(samples).argmin(axis=1)] == ["x", "y", "p", "q"]
    for before in ("", "x", "xa", "xab", "yab ", "zzz", "\n\n\n"):
        ends = np.array([[*before.encode(), b] for b in range(256)], np.uint8)
        ends[0x41:0x5B, -1] = 0xFF  # capitals count as small letters, so their own bytes are as rare as one that no text has
        whole = model.measure(ends.ravel(), np.arange(257) * ends.shape[1])
        assert np.allclose(np.exp2(measure([before]) - whole).sum(axis=0), 1, atol=1e-3)  # the context spends its whole chance


def test_every_language_is_drawn(spark):
    rows = spark.range(1200).selectExpr("repeat(concat('text ', id, ' '), 200) AS text", "concat('l', id % 20) AS lang")
    assert len(language.learn(rows, sample_bytes=1000).languages) == 20


def test_url_rules(spark):
    rules = [url_rules.PrefixRule("org", "/", "allow"), url_rules.PrefixRule("a.org", "/x", "block")]
    urls = ["http://A.org/x1?q", "http://b.a.org/y", "https://ba.org/x", "http://a.org", "a.org/x", None]
    labelled = spark.createDataFrame([(f"http://site{k}.net/casino/{k}", "block") for k in range(50)] + [(f"http://site{k}.net/news/{k}", "allow") for k in range(50)], "url string, verdict string")
    got = url_rules.judge(spark.createDataFrame([(u,) for u in [*urls, "http://new.net/casino/"]], "url string"), rules, labelled).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got[:6]] == [
        ("a.org", "/x1", "a.org/x", "block"), ("b.a.org", "/y", "org/", "allow"), ("ba.org", "/x", "org/", "allow"), ("a.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow")]
    assert got[6].verdict == "block"


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id int, text string")
    assert repeats.remove_repeats(none).count() == near.link_near(none).count() == decontaminate.find_passages(none, items).count() == 0
    assert topk.top_rows(spark.createDataFrame([], "vec_id bigint, vector array<bigint>"), F.lit(True), 3).count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.pack(packing.cut_documents(none, packing.read_vocabulary(path))).count() == 0
    assert url_rules.judge(spark.createDataFrame([], "url string"), []).count() == 0
