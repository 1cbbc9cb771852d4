"""The jobs over stored tables and the corpus pipeline against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from roadlens.llm import queries

WORDS = [f"w{k}" for k in range(200)]
PASSAGE = "the quick brown fox jumps over one lazy dog today and then sleeps"


def _text(seed, count):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    long = _text(900, 400)
    texts = [None, "", "??", long, long, long.replace("w1 ", "W1 "), "x " + long, _text(1, 30) + " " + PASSAGE + ". " + _text(2, 30), "one, two", *(_text(k, 40) for k in range(10, 60))]
    texts += [_text(k, 20) + " you numbskull blockhead " + _text(k + 500, 20) for k in range(60, 100)]
    docs = [(k, t, ("aa", "bb")[k % 2], "src", 0) for k, t in enumerate(texts)]
    tables = {
        "documents": (docs, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        "labels": ([(k, 1, int("numbskull" in (t or ""))) for k, t in enumerate(texts)], "doc_id bigint, quality int, toxic int"),
        "benchmark": ([("b1", PASSAGE.upper()), ("b2", "One two!"), (None, PASSAGE), ("b3", None), ("b4", " ".join(PASSAGE.split()[2:]))], "item_id string, text string"),
        "pages": ([(1, "http://A.org/x?q", "<p>same</p>"), (2, "https://b.example.org/es/1", "<p>same</p>"), (3, None, None), (4, "ftp://a.com/de/#f", ""), (5, "no scheme", "é")], "page_id bigint, url string, html string"),
        "embeddings": ([(k, [((k * 7 + j * 3) % 11) / 8 - 0.6 for j in range(4)]) for k in range(120)] + [(150, [float("nan")] * 4), (200, None)], "vec_id bigint, embedding array<float>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/full/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{path}/empty/{name}.parquet")
    return path, dict(enumerate(texts))


def _rows(spark, job, folder, key="doc_id"):
    rows = job(spark, f"{folder[0]}/full").collect()
    return {r[key]: r for r in rows}, len(rows)


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _share(key, parts):
    return zlib.crc32(str(key).encode()) % parts


def test_benchmark_hits(spark, folder):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    items = {"b1": split(PASSAGE), "b2": ["one", "two"], "b4": split(PASSAGE)[2:]}
    windows = {i: {tuple(w[k : k + 10]) for k in range(max(1, len(w) - 9))} for i, w in items.items()}
    got, count = _rows(spark, queries.benchmark_hits, folder)
    for k, text in folder[1].items():
        words, hit, found = split(text), set(), set()
        for i, own in windows.items():
            for w in own:
                for at in range(len(words) - len(w) + 1):
                    if tuple(words[at : at + len(w)]) == w:
                        hit.update(range(at, at + len(w)))
                        found.add(i)
        assert tuple(got[k]) == (k, len(words), len(hit), len(found), _sha(",".join(sorted(found))), bool(hit))
    assert count == len(folder[1])


def test_repeated_passages_and_near_duplicates(spark, folder):
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in folder[1].items()}
    seen, got = {}, _rows(spark, queries.repeated_passages, folder)[0]
    for k, own in words.items():
        spans = [tuple(own[i : i + 13]) for i in range(len(own) - 12)]
        gone = {i + j for i, s in enumerate(spans) if seen.get(s, k) < k for j in range(13)}
        for s in spans:
            seen.setdefault(s, k)
        assert tuple(got[k]) == (k, len(own), len(gone), _sha(" ".join(w for i, w in enumerate(own) if i not in gone)))
    near = _rows(spark, queries.near_duplicates, folder)[0]
    assert [near[k].component_id for k in range(8)] == [0, 1, 2, 3, 3, 3, 3, 7]
    assert [near[k].n_shingles for k in (0, 1, 2, 8)] == [0, 0, 1, 1]


def test_learned_columns(spark, folder):
    toxic, languages = (_rows(spark, job, folder)[0] for job in (queries.toxicity_scores, queries.document_languages))
    for k, text in folder[1].items():
        assert toxic[k].held_out == (_share(k, 5) == 0) and toxic[k].predicted == (toxic[k].score >= 0.5) == ("numbskull" in (text or ""))
        assert languages[k].held_out == (_share(k, 3) == 1) and 0 <= languages[k].score <= 1
        assert (languages[k].lang_pred == "und") == (not re.search("[a-z]", text or ""))


def test_pages(spark, folder):
    records, count = _rows(spark, queries.archived_pages, folder, "page_id")
    bodies = {1: b"<p>same</p>", 2: b"<p>same</p>", 3: b"", 4: b"", 5: "é".encode()}
    kinds = {1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    assert count == 5
    for k, body in bodies.items():
        assert tuple(records[k]) == (k, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), *kinds[k])
    verdicts = {k: tuple(r)[1:4] for k, r in _rows(spark, queries.url_verdicts, folder, "page_id")[0].items()}
    assert verdicts == {1: ("a.org", "/x", "org/"), 2: ("b.example.org", "/es/1", "example.org/es/"), 3: ("", "", None), 4: ("a.com", "/de/", "com/de/"), 5: ("", "", None)}


def test_nearest_vectors(spark, folder):
    vectors = {r.vec_id: [int(256 * x // 1) for x in r.embedding] for r in spark.read.parquet(f"{folder[0]}/full/embeddings.parquet").where("vec_id < 150").collect()}
    best = {(q, n + 1, k, -s) for q in (0, 50, 100) for n, (s, k) in enumerate(sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), k) for k, v in vectors.items() if k != q)[:5])}
    assert {tuple(r) for r in queries.nearest_vectors(spark, f"{folder[0]}/full").collect()} == best


def test_sharded_documents(spark, folder):
    got, count = _rows(spark, queries.sharded_documents, folder)
    assert count == len(folder[1]) and {r.law for r in got.values()} == {"key"}
    for k, text in folder[1].items():
        body = (text or "").encode()
        assert (got[k]["size"], got[k].text_crc32) == (len(body) + 16, zlib.crc32(body)) and got[k].grown_shard in (got[k].shard, 40)
    assert all(sorted(r.slot for r in got.values() if r.shard == s) == list(range(n)) for s, n in Counter(r.shard for r in got.values()).items())


JOBS = [queries.page_texts, queries.toxicity_scores, queries.document_languages, queries.archived_pages, queries.best_phrases, queries.infill_texts]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_empty_tables(spark, folder, job):
    assert job(spark, f"{folder[0]}/empty").count() == 0


def test_corpus_pipeline(spark, folder):
    """Toxic texts, near duplicates and benchmark leaks go; everything else is packed."""
    kept = {r.doc_id for r in corpus_pipeline.run(spark, f"{folder[0]}/full").collect()}
    assert kept == {k for k, t in folder[1].items() if "numbskull" not in (t or "") and k not in (4, 5, 6, 7, 8)}
    assert corpus_pipeline.run(spark, f"{folder[0]}/empty").count() == 0
