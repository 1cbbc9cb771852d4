"""Fill-in-the-middle texts against plain slicing. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from roadlens.llm import infill

TEXTS = [None, "", "a", "é", "\n", "one two  three\nfour ", "x" * 255 + "é" * 300 + "😀" * 90, "with <S> inside", "<P", "<<M", "ab <" * 400, "line one\n\nline three\n", "ü b " * 60_000]
PIECES = {"characters": "(?s).", "words": r"(?s)^\s*(?:\S+\s*)?|\S+\s*", "lines": r"[^\n]*\n|[^\n]+"}


def _pieces(text, unit):
    return [p for p in re.findall(PIECES[unit], text) if p]


@pytest.mark.parametrize("unit", infill.UNITS)
def test_equals_slicing_and_can_be_undone(spark, unit):
    docs = [(k, t, "clash", "clash") for k, t in enumerate(TEXTS * 4)] + [(5, TEXTS[5], "clash", "clash"), (None, "no key", "clash", "clash")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, form string, _cut string")
    got = infill.fill_in_middle(frame, unit=unit).withColumn("back", infill.restore(F.col("infill"), F.col("form"))).collect()
    forms = set()
    for r in got:
        text, digits = r.text or "", hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h, pieces = [int(digits[8 * k : 8 * k + 8], 16) for k in range(4)], _pieces(text, unit)
        low, high = sorted(x % (len(pieces) + 1) for x in h[:2])
        p, m, s = "".join(pieces[:low]), "".join(pieces[low:high]), "".join(pieces[high:])
        assert r.n_units == len(pieces) and r.back == text and r._cut == "clash"
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            assert (r.form, r.prefix_chars, r.middle_chars, r.infill) == ("plain", None, None, text)
        else:
            form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 20 else ("psm", f"<P>{p}<S>{s}<M>{m}")
            assert (r.form, r.prefix_chars, r.middle_chars, r.infill) == (form, len(p), len(m), out)
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"} and len(got) == len(docs)


def test_no_documents(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
