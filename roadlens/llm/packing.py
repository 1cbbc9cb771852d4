"""Pack tokenised documents into as few sequences of a fixed length as possible.

Documents differ only by their length, so the plan is made on the count of
pieces of each length, a table whose size does not depend on the data. Bin
completion builds one sequence after another around the longest piece left:
branch and bound looks for the filling that wastes least, starts from the
best-fit filling, skips fillings that a fuller one dominates, and stops where
nothing is wasted. A filling is used as often as the counts allow. Spark then
numbers the pieces of each length and gives each its place in the plan.

Defined cases: a null text is an empty one and makes a piece with only the end
token. A document longer than a sequence is cut into full pieces, the first of
which may be shorter. Rows are kept as they are; rows with the same key are
packed apart.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.tokens import slices

#: Tokens in a sequence, and the token that ends each document.
LENGTH, END = 1024, 2

#: How byte-level vocabularies of this kind split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_GAP = re.compile(r"\s{1000}")


def read_vocabulary(path: str) -> bytes:
    """The vocabulary file of a byte-level BPE tokenizer, as it is handed to the tasks."""
    with open(path, "rb") as file:
        return file.read()


class Encoder:
    """Token ids as ``tokenizers`` gives them for a vocabulary.

    Most texts are encoded by ``tiktoken``, which gives the same ids several
    times faster. It does not know special tokens and fails on very long runs
    of white space, so ``tokenizers`` itself encodes the texts that have them.
    """

    def __init__(self, vocabulary: bytes):
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
        parts = json.loads(vocabulary)
        self.special = {t["content"] for t in parts["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in parts["model"]["vocab"].items() if token not in self.special}
        self.fast = tiktoken.Encoding("documents", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.full = tokenizers.Tokenizer.from_buffer(vocabulary)

    def encode(self, text: str) -> list[int]:
        if any(token in text for token in self.special) or _LONG_GAP.search(text):
            return self.full.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> Encoder:
    return Encoder(vocabulary)


def cut_documents(docs: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text", length: int = LENGTH, end: int = END, with_ids: bool = True) -> DataFrame:
    """Tokenise documents and cut those longer than ``length``: a row per piece.

    ``task`` and ``nth`` number the pieces of one length within a task.
    ``ids`` holds the tokens themselves, unless they are not asked for.
    """
    names = ["piece", "start", "length", "ids_crc32", "task", "nth", *["ids"] * with_ids]
    schema = f"{key} {docs.schema[key].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint" + ", ids array<int>" * with_ids

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = _encoder(vocabulary), TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        for batch in slices(batches, text):
            rows, owner = [], []
            for i, value in enumerate(batch.column(text).to_pylist()):
                ids = np.array([*encoder.encode(value or ""), end], "<u4")
                stop = (len(ids) - 1) % length + 1
                begin = 0
                while begin < len(ids):
                    size = stop - begin
                    rows.append((len(owner) and owner[-1] == i and rows[-1][0] + 1 or 0, begin, size, zlib.crc32(ids[begin:stop]), task, int(seen[size]), *[ids[begin:stop].astype(np.int32)] * with_ids))
                    owner.append(i)
                    seen[size] += 1
                    begin, stop = stop, stop + length
            columns = [pa.array(x) for x in zip(*rows, strict=True)]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), *[pa.list_(pa.int32())] * with_ids]
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(owner)), *(c.cast(k) for c, k in zip(columns, kinds, strict=True))], [key, *names])

    return docs.select(key, text).mapInArrow(cut, schema)


def complete(room: int, counts: np.ndarray, sizes: np.ndarray) -> list[int]:
    """The pieces that waste least of ``room``, longest first."""
    best: tuple[int, list[tuple[int, int]]] = (room + 1, [])
    dead: set[tuple[int, int]] = set()

    def search(left: int, below: int, taken: list[tuple[int, int]]) -> bool:
        """Try fillings whose next pieces are shorter than ``below``; true once nothing is wasted.

        Each step takes all pieces of one size at once, so that a filling has
        few steps however many pieces it holds.
        """
        nonlocal best
        if left < best[0]:
            best = left, taken[:]
        if left == 0:
            return True
        if (left, below) in dead:
            return False
        at = int(np.searchsorted(sizes, min(left, below - 1), side="right")) - 1
        while at >= 0:  # longest first: the first way down is the best-fit filling
            size = int(sizes[at])
            for times in range(min(int(counts[size]), left // size), 0, -1):
                taken.append((size, times))
                if search(left - size * times, size, taken):
                    return True
                taken.pop()
            at -= 1
        dead.add((left, below))
        return False

    search(room, room + 1, [])
    return [size for size, times in best[1] for _ in range(times)]


def plan(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Fillings with how often each is used, for ``counts[size]`` pieces of each size."""
    counts, length, out = counts.copy(), len(counts) - 1, []
    while (sizes := np.flatnonzero(counts)).size:
        longest = int(sizes[-1])
        counts[longest] -= 1
        filling = [longest, *complete(length - longest, counts, sizes)]
        counts[longest] += 1
        kinds, each = np.unique(filling, return_counts=True)
        times = int((counts[kinds] // each).min())
        counts[kinds] -= each * times
        out.append((times, filling))
    return out


class Places:
    """Where the n-th piece of each length goes, by the plan."""

    def __init__(self, fillings: list[tuple[int, list[int]]], length: int):
        rows: dict[int, list[tuple[int, int, int, list[int]]]] = {}
        taken, sequence = np.zeros(length + 1, np.int64), 0
        for times, filling in fillings:
            offsets: dict[int, list[int]] = {}
            for size, offset in zip(filling, np.cumsum([0, *filling[:-1]]).tolist(), strict=True):
                offsets.setdefault(size, []).append(offset)
            for size, own in offsets.items():
                rows.setdefault(size, []).append((int(taken[size]), sequence, len(own), own))
                taken[size] += times * len(own)
            sequence += times
        self.rows = {size: ([r[0] for r in own], own) for size, own in rows.items()}

    def find(self, size: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        for s in np.unique(size):
            own, (starts, uses) = np.flatnonzero(size == s), self.rows[int(s)]
            use = np.searchsorted(starts, nth[own], side="right") - 1
            for u in np.unique(use):
                first, base, per, offsets = uses[u]
                at = own[use == u]
                k = nth[at] - first
                sequence[at], offset[at] = base + k // per, np.array(offsets)[k % per]
        return sequence, offset


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``sequence_id`` and the ``offset`` in it to the pieces of ``cut_documents``."""
    pieces = pieces.checkpoint()  # the numbering must not change between its two uses
    sizes = pieces.groupBy("task", "length").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    counts = np.zeros(length + 1, np.int64)
    for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[r["length"]] = r["n"]
    places = Places(plan(counts), length)
    out = pieces.join(starts, ["task", "length"]).withColumn("nth", F.col("nth") + F.col("before")).select(*pieces.columns)
    out = out.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")})

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.find(*(batch.column(c).to_numpy() for c in ("length", "nth")))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *map(pa.array, found)], batch.schema.names)

    return out.mapInArrow(place, out.schema).drop("task", "nth")
