"""Remove word sequences that an earlier document already has.

The windows of ``window`` consecutive words are the edges of a de Bruijn graph
over all documents. Writing out every edge would cost far more than the texts
themselves, so edges are first compacted: neighbouring windows that share an
anchor, the smallest hash of the shorter k-grams in them, form one path. If all
documents continue an anchor in the same way, the path does not branch and its
first document is that of every edge on it. Only paths that branch are opened
and their edges compared one by one. Each removed span names the document that
holds its first window, so a reader can look it up.

Defined cases: a null text has no words and stays null. A document without an
id comes after all others, so it loses what any other has, and removes nothing
from them. Rows that share an id do not remove each other's words. Windows are
judged on the texts as given, not on what is left of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.groups import MESSAGE, NO_ID, ask, deal, group_words, ids, look_up, messages, runs, senders, unpack
from roadlens.llm.tokens import Words, cover, list_column, mix, run_hashes, slices, split_words, with_columns

#: Words in a window, and in the k-grams that anchor it.
WINDOW, ANCHOR = 13, 7

_PATH, _EDGE = 1, 2
_ADDED = {"n_words": "bigint", "n_removed": "bigint", "removed_starts": "array<int>", "removed_ends": "array<int>", "removed_first_in": "array<bigint>"}


class Paths:
    """The windows of a group of documents, compacted into paths by their anchors."""

    def __init__(self, table: pa.Table, key: str, text: str, window: int, anchor: int):
        words, self.row = group_words(table, text)
        self.doc = ids(table, key)[self.row] if len(self.row) else np.zeros(0, np.int64)
        self.edges = run_hashes(words, window)
        grams, count = run_hashes(words, anchor), len(self.edges)
        least = grams[:count].copy()
        for k in range(1, window - anchor + 1):
            np.minimum(least, grams[k : k + count], out=least)
        whole = self.row[:count] == self.row[window - 1 :][:count]
        new = np.ones(count, bool)
        new[1:] = (least[1:] != least[:-1]) | ~whole[:-1] | (self.row[1:count] != self.row[: count - 1])
        self.start = np.flatnonzero(new & whole)
        stop = np.flatnonzero(np.r_[new[1:] | ~whole[1:], True] & whole) if count else self.start
        self.size = stop - self.start + 1
        self.anchor = least[self.start]
        #: Hash of all words of the path; its first and last window overlap and so cover them.
        self.content = mix(self.edges[self.start] * np.uint64(3) + self.edges[stop] + self.size.astype(np.uint64)) | np.uint64(1)
        order = np.argsort(self.anchor, kind="stable")
        at = runs(self.anchor[order])
        self.known = self.anchor[order][at]
        if len(at):
            self.first = np.minimum.reduceat(self.doc[self.start][order], at)
            low, high = (f.reduceat(self.content[order], at) for f in (np.minimum, np.maximum))
            self.only = np.where(low == high, low, np.uint64(0))  # 0: the path branches within the group
        else:
            self.first, self.only = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def resolve(self, replies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First document of each path; the windows on paths that branch, and whether other groups have these paths too."""
        first, open_ = self.first.copy(), self.only == 0
        elsewhere = np.zeros(len(first), bool)
        part = replies.filter(pc.equal(replies.column("kind"), _PATH))
        at, there = look_up(unpack(part, "keys", np.uint64), self.known)
        first[at[there]] = unpack(part, "first", np.int64)[there]
        open_[at[there]] = unpack(part, "second", bool)[there]
        elsewhere[at[there]] = True
        mine, _ = look_up(self.anchor, self.known)
        split = open_[mine]
        return first[mine], self.windows(split), np.repeat(elsewhere[mine][split], self.size[split])

    def windows(self, paths: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Positions of all windows of the given paths."""
        size = self.size[paths]
        return np.repeat(self.start[paths] - np.cumsum(size) + size, size) + np.arange(size.sum())


def _least(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key with its smallest document."""
    order = np.argsort(keys, kind="stable")
    at = runs(keys[order])
    return keys[order][at], np.minimum.reduceat(docs[order], at) if len(at) else docs[:0]


def _send(buckets: int, grp: int, kind: int, keys: np.ndarray, first: np.ndarray, *rest: np.ndarray) -> pa.Table:
    order = np.argsort(first, kind="stable")  # equal ids side by side take little room
    return messages((keys[order] % np.uint64(buckets)).astype(np.int32), grp, kind, keys[order], first[order], *(x[order] for x in rest))


def _compare(sent: pa.Table) -> pa.Table:
    """Tell every group that shares a key with another the first document, and whether the path branches."""
    keys, first, grp = unpack(sent, "keys", np.uint64), unpack(sent, "first", np.int64), senders(sent, np.uint64)
    content = unpack(sent, "second", np.uint64)
    order = np.argsort(keys, kind="stable")
    at = runs(keys[order])
    size = np.diff(np.r_[at, len(keys)])
    least = np.repeat(np.minimum.reduceat(first[order], at), size)
    branches = np.zeros(len(keys), bool)
    if len(content):
        low, high = (np.repeat(f.reduceat(content[order], at), size) for f in (np.minimum, np.maximum))
        branches = (low != high) | (low == 0)
    many = np.repeat(size > 1, size)
    bucket, kind = sent.column("bucket")[0].as_py(), sent.column("kind")[0].as_py()
    return messages(grp[order][many], bucket, kind, keys[order][many], least[many], branches[many], reply=True)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Cut out of each text the words in any window that a document with a smaller ``key`` has too.

    Returns the rows of ``docs`` with the shortened text, ``n_words`` before,
    ``n_removed``, and the removed word ranges with the first document of each.
    """
    dealt, count = deal(docs, key, text)
    texts = dealt.groupBy("_grp")

    def send_paths(table: pa.Table) -> pa.Table:
        paths = Paths(table, key, text, window, anchor)
        return _send(count, table.column("_grp")[0].as_py(), _PATH, paths.known, paths.first, paths.only)

    about_paths = ask(texts.applyInArrow(send_paths, MESSAGE), _compare)

    def send_edges(table: pa.Table, replies: pa.Table) -> pa.Table:
        paths = Paths(table, key, text, window, anchor)
        _, edges, shared = paths.resolve(replies)
        edges = edges[shared]
        return _send(count, table.column("_grp")[0].as_py(), _EDGE, *_least(paths.edges[edges], paths.doc[edges]))

    about_edges = ask(texts.cogroup(about_paths.groupBy("grp")).applyInArrow(send_edges, MESSAGE), _compare)
    result = docs.withColumns({name: F.lit(None).cast(kind) for name, kind in _ADDED.items()}).schema

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        paths = Paths(table, key, text, window, anchor)
        first, edges, _ = paths.resolve(replies)
        source = np.full(len(paths.edges), NO_ID)
        source[paths.windows()] = np.repeat(first, paths.size)
        known, least = _least(paths.edges[edges], paths.doc[edges])
        part = replies.filter(pc.equal(replies.column("kind"), _EDGE))
        at, there = look_up(unpack(part, "keys", np.uint64), known)
        least[at[there]] = unpack(part, "first", np.int64)[there]
        if len(edges):
            source[edges] = least[look_up(paths.edges[edges], known)[0]]
        starts = np.flatnonzero(source < paths.doc[: len(source)])
        gone = cover(starts, window, len(paths.row))
        batches, done = [], 0
        for batch in slices(table.drop_columns(["_grp"]).to_batches(), text):
            words = split_words(batch.column(text))
            own = slice(done, done + len(words.row))
            batches.append(_cut(batch, text, words, gone[own], np.r_[source, np.full(len(gone) - len(source), NO_ID)][own]))
            done = own.stop
        return pa.Table.from_batches(batches)

    return texts.cogroup(about_paths.unionAll(about_edges).groupBy("grp")).applyInArrow(cut, result)


def _cut(batch: pa.RecordBatch, text: str, words: Words, gone: np.ndarray, source: np.ndarray) -> pa.RecordBatch:
    edge = np.ones(len(gone) + 1, bool)
    edge[1:-1] = words.row[1:] != words.row[:-1]
    first = np.flatnonzero(gone & (edge[:-1] | ~np.r_[False, gone[:-1]]))
    last = np.flatnonzero(gone & (edge[1:] | ~np.r_[gone[1:], False])) + 1
    row = words.row[first]
    texts = batch.column(text).to_pylist()
    for i in np.unique(row):
        raw, at = texts[i].encode(), 0
        shift = words.start[words.bounds[i]] - _lead(raw)
        kept = []
        for a, b in zip(first[row == i], last[row == i], strict=True):
            kept.append(raw[at : words.start[a] - shift])
            at = words.start[b] - shift if b < words.bounds[i + 1] else len(raw)
        texts[i] = b"".join([*kept, raw[at:]]).decode()
    spans = np.bincount(row, minlength=len(batch))
    counts = np.bincount(words.row, weights=gone, minlength=len(batch))
    return with_columns(
        batch,
        **{text: pa.array(texts, batch.column(text).type)},
        n_words=pa.array(np.diff(words.bounds), pa.int64()),
        n_removed=pa.array(counts.astype(np.int64)),
        removed_starts=list_column(pa.array(first - words.bounds[row], pa.int32()), spans),
        removed_ends=list_column(pa.array(last - words.bounds[row], pa.int32()), spans),
        removed_first_in=list_column(pa.array(source[first], pa.int64()), spans),
    )


def _lead(raw: bytes) -> int:
    """Bytes of white space before the first word."""
    return len(raw) - len(raw.lstrip(b" \t\n\v\f\r"))
