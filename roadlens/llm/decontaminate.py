"""Find benchmark passages inside documents by winnowing.

Every benchmark item is cut into windows of ``window`` words. Of the k-grams
inside a window only the one with the smallest hash is kept as a fingerprint,
so two texts that share a window always share a fingerprint. Spark joins the
fingerprints of documents and benchmark, and compares the windows around those
that meet; the windows found are then merged to passages.

Both sides may be as large as they like. Only a bit map of fixed size, which
tells most fingerprints that no item has, goes to every task that reads
documents. It keeps the join small; the join alone decides.

Defined cases: a null or wordless document has no hits; a wordless item is
never found; an item shorter than a window is one window of its own length;
items that share an id count once; an item without an id is left out. Rows are
kept as they are, repeated ones too. Result columns replace document columns
of the same name.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tokens import ALPHANUMERIC, run_hashes, run_starts, slices, split_words, with_columns
from roadlens.session import shared_dir

#: Words in a window, and in a fingerprint.
WINDOW, GRAM = 10, 5
#: Leading bits of a fingerprint that the bit map tells apart; it has two to this power bits.
MAP_BITS = 22

_KEY = "length int, fingerprint bigint, window bigint"


def _keys(hashes: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and hash of the run of ``length`` words that starts at each word; a short run is its own fingerprint."""
    whole = run_hashes(hashes, length)
    if length < window:
        return whole, whole
    grams = run_hashes(hashes, min(GRAM, window))
    least = grams[: len(whole)].copy()
    for k in range(1, len(grams) - len(whole) + 1):
        np.minimum(least, grams[k : k + len(whole)], out=least)
    return least, whole


def _rows(length: int, at: np.ndarray, keys: tuple[np.ndarray, np.ndarray], **columns: pa.Array) -> pa.RecordBatch:
    fingerprint, whole = (pa.array(k[at].view(np.int64)) for k in keys)
    return pa.RecordBatch.from_pydict({"length": pa.array(np.full(len(at), length), pa.int32()), "fingerprint": fingerprint, "window": whole, **columns})


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The windows of all benchmark items, with their fingerprints."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes, sizes = words.hashes(), np.diff(words.bounds)
            for length in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
                at = np.flatnonzero(run_starts(words, length))
                if length < window:
                    at = at[sizes[words.row[at]] == length]
                yield _rows(length, at, _keys(hashes, length, window), item_id=batch.column("item_id").take(pa.array(words.row[at])))

    named = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    return named.mapInArrow(cut, f"{_KEY}, item_id string").distinct()


def _bit_map(windows: DataFrame) -> bytes:
    """A map with the bit of every fingerprint's leading ``MAP_BITS`` bits set."""
    bit = F.shiftrightunsigned("fingerprint", 64 - MAP_BITS).alias("bit")
    words = windows.select(bit).groupBy(F.expr("bit DIV 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))").alias("bits")).toArrow()
    out = np.zeros(2**MAP_BITS // 64, np.int64)
    out[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    return out.tobytes()


def _candidates(docs: DataFrame, text: str, windows: DataFrame, window: int) -> DataFrame:
    """The runs of words of ``docs`` whose fingerprint an item may have, by the digest of their text."""
    lengths, packed = sorted(r[0] for r in windows.select("length").distinct().collect()), _bit_map(windows)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little").astype(bool)
        for batch in slices(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes = words.hashes()
            for length in lengths:
                if len(hashes) < length:
                    continue
                keys = _keys(hashes, length, window)
                at = np.flatnonzero(known[keys[0] >> np.uint64(64 - MAP_BITS)] & run_starts(words, length))
                row = words.row[at]
                yield _rows(length, at, keys, digest=batch.column("digest").take(pa.array(row)), start=pa.array(at - words.bounds[row], pa.int32()))

    return docs.select(F.md5(text).alias("digest"), F.col(text).alias("text")).mapInArrow(find, f"{_KEY}, digest string, start int")


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the found windows of each text, which may overlap, to separate passages."""
    for batch in batches:
        starts, ends = [], []
        for spans in batch.column("spans"):
            start, length = (spans.values.field(name).to_numpy() for name in ("start", "length"))
            order = np.argsort(start, kind="stable")
            start, end = start[order], np.maximum.accumulate((start + length)[order])
            apart = start[1:] > end[:-1]
            starts.append(start[np.r_[True, apart]])
            ends.append(end[np.r_[apart, True]])
        lists = [pa.array(x, pa.list_(pa.int32())) for x in (starts, ends)]
        yield pa.RecordBatch.from_arrays([batch.column("digest"), *lists, batch.column("items")], ["digest", "starts", "ends", "items"])


def _count_words(docs: DataFrame, text: str) -> DataFrame:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words = split_words(batch.column(text), ALPHANUMERIC)
            yield with_columns(batch, n_words=pa.array(np.diff(words.bounds), pa.int64()))

    out = docs.withColumn("n_words", F.lit(0).cast("bigint"))
    return out.mapInArrow(count, out.schema)


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Mark the words of ``docs`` that stand in a window of a benchmark item.

    Returns every row of ``docs`` with ``n_words``, the half-open word ranges
    ``hit_starts`` to ``hit_ends``, and ``hit_items``, the ids of the items
    found in it. Words are runs of letters and digits, compared without case.

    What is found is written to the shared folder by the digest of the text, so
    that Spark knows its size when it joins it with the documents: as long as
    little is found, no document is shuffled.
    """
    spark, folder = docs.sparkSession, f"{shared_dir(docs.sparkSession)}/passages-{uuid.uuid4().hex}"
    item_windows(items, window).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    met = _candidates(docs, text, windows, window).join(windows, ["length", "fingerprint", "window"])
    found = met.groupBy("digest").agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("item_id").alias("items"))
    found.mapInArrow(_merge, "digest string, starts array<int>, ends array<int>, items array<string>").write.parquet(f"{folder}/found")

    counted = _count_words(docs, text)
    joined = counted.select(F.struct("*").alias("doc"), F.md5(text).alias("digest")).join(spark.read.parquet(f"{folder}/found"), "digest", "left")
    results = {"hit_starts": "starts", "hit_ends": "ends", "hit_items": "items"}
    kept = [F.col("doc")[c].alias(c) for c in counted.columns if c not in results]
    return joined.select(*kept, *[F.coalesce(F.col(c), F.array().cast("array<string>" if c == "items" else "array<int>")).alias(name) for name, c in results.items()])
