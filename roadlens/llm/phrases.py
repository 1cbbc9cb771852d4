"""Find the word pairs and triples of each language that belong together.

A phrase that occurs a times is cut in two parts with l and r occurrences and
scores a * a / (l * r) millionths, over its worst cut. Phrases that mostly
occur inside a longer one are left out, and each language keeps its best.

Most triples can't be among the best, so the search grows them best-first.
Words and pairs are counted once, by their hashes first, so that only frequent
ones are ever spelled out. A triple that starts with the pair (u, v)
scores at most count(u, v) / count(u), which is known by then. A floor is set
for each language at the score of a high-ranking pair, and only pairs whose
bound or own score reaches it are grown, in one pass over the texts. All phrases
above the floor are then settled, ties included. Languages with too few of them
go on with a lower floor, until all are settled or every pair has been grown.

Which phrases to look at travels to the tasks as bitmaps over their hashes, whose
size is fixed. A phrase that shares its bit with another is looked at for nothing,
which costs time and changes no result.

Defined cases: a null text has no words, and a null language is ``und``.
Repeated rows count as often as they occur. A language without phrases that
occur often enough has no row. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.tokens import byte_class, hash_spans, mix, run_hashes, slices, split_words, text_buffer

#: Phrases don't reach across these: . , ; : ! ? and the line breaks 0x0A to 0x0D.
BREAKS = byte_class([*b".,;:!?", *range(0x0A, 0x0E)])
WORD = ~(BREAKS | byte_class(b" \t"))
#: Texts are counted in slices of about this many bytes.
SLICE = 1 << 22
#: Bits in each bitmap of pairs: 2^25, which is 4 MB.
BITS = 25
#: Bits in one row of Spark's bitmap functions.
_ROW = 1 << 15

COUNTS = "lang string, size int, phrase string, pair bigint, n bigint"


def _spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The strings that stand at the given places of a text buffer."""
    at = np.r_[0, np.cumsum(end - start)]
    places = np.arange(at[-1]) + np.repeat(start - at[:-1], end - start)
    return pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data[places])]).cast(pa.string())


class Slice:
    """The words of some texts, with each run of words hashed together with the language of its text."""

    def __init__(self, batch: pa.RecordBatch):
        self.lang = batch.column("lang")
        words = split_words(batch.column("text"), WORD, lower=True)
        size = words.end - words.start
        self.start = np.r_[0, np.cumsum(size + 1)][:-1]  # in a buffer with one space after each word
        self.end = self.start + size
        self.data = np.full(int((size + 1).sum()), 0x20, np.uint8)
        letters = np.ones(len(self.data), bool)
        letters[self.end] = False
        self.data[letters] = words.data[WORD[words.data]]
        self.row, self.piece = words.row, np.cumsum(BREAKS[words.data])[words.start] if len(words.start) else words.start
        names, at = text_buffer(self.lang)
        self.seeds, self.hashes = hash_spans(names, at[:-1], at[1:]), words.hashes()

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of ``size`` words, and whether it lies in one piece of one text."""
        keys = run_hashes(self.hashes, size)
        last = slice(size - 1, size - 1 + len(keys))
        whole = (self.row[: len(keys)] == self.row[last]) & (self.piece[: len(keys)] == self.piece[last])
        return mix(keys ^ self.seeds[self.row[: len(keys)]]), whole

    def count(self, size: int, keys: np.ndarray, chosen: np.ndarray) -> pa.RecordBatch:
        """A row for each different phrase among the chosen runs."""
        at = np.flatnonzero(chosen)
        pair, first, n = np.unique(keys[at], return_index=True, return_counts=True)
        first = at[first]
        columns = [self.lang.take(pa.array(self.row[first])), np.full(len(n), size, np.int32), _spans(self.data, self.start[first], self.end[first + size - 1]), pair.view(np.int64), n]
        return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["lang", "size", "phrase", "pair", "n"])

    def words_by_language(self) -> pa.RecordBatch:
        """How many words each language has, as the count of the phrase of no words."""
        rows = np.bincount(self.row, minlength=len(self.lang))
        found = pa.table({"lang": self.lang, "n": pa.array(rows)}).group_by("lang").aggregate([("n", "sum")])
        none = len(found)
        return pa.RecordBatch.from_arrays([found["lang"].combine_chunks(), pa.array(np.zeros(none, np.int32)), pa.array([""] * none, pa.string()), pa.array(np.zeros(none, np.int64)), found["n_sum"].combine_chunks()], ["lang", "size", "phrase", "pair", "n"])


def _counted(docs: DataFrame, count: Callable[[Slice], Iterable[pa.RecordBatch]], least: int) -> DataFrame:
    """Phrases that occur at least ``least`` times; ``count`` says which ones to look at in a slice of texts."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE):
            yield from count(Slice(batch))

    found = docs.mapInArrow(work, COUNTS).groupBy("lang", "size", "phrase").agg(F.min("pair").alias("pair"), F.sum("n").alias("n"))
    return found.where(F.col("n") >= least)


def frequent_hashes(docs: DataFrame, least: int) -> np.ndarray:
    """A bitmap of the words and word pairs that occur at least ``least`` times.

    Phrases with equal hashes are counted as one, so a count can only be too
    high, and no frequent phrase is missed.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE):
            part = Slice(batch)
            for size in (1, 2):
                keys, whole = part.runs(size)
                keys, n = np.unique(keys[whole], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["pair", "n"])

    found = docs.mapInArrow(work, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    return _bitmap(found.where(F.col("n") >= least))


def count_pairs(docs: DataFrame, frequent: np.ndarray, least: int) -> DataFrame:
    """Words and word pairs that occur at least ``least`` times, and the number of words of each language."""

    def count(part: Slice) -> Iterator[pa.RecordBatch]:
        yield part.words_by_language()
        for size in (1, 2):
            keys, whole = part.runs(size)
            yield part.count(size, keys, whole & _has(frequent, keys))

    return _counted(docs, count, least)


def _bitmap(pairs: DataFrame) -> np.ndarray:
    """One bit for each of the 2 ** BITS shares of hashes, set where one of ``pairs`` falls into the share."""
    share = F.shiftrightunsigned("pair", 64 - BITS)
    rows = pairs.groupBy(F.shiftright(share, 15).cast("int").alias("k")).agg(F.bitmap_construct_agg(share % _ROW).alias("bits")).collect()
    out = np.zeros((1 << BITS) // 8, np.uint8)
    for r in rows:  # at most 2 ** BITS / 2 ** 15 rows of 4 KB
        out[r["k"] * _ROW // 8 :][: _ROW // 8] = np.frombuffer(r["bits"], np.uint8)
    return out


def _has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    share = keys >> np.uint64(64 - BITS)
    return (bitmap[share >> np.uint64(3)] >> (share & np.uint64(7)).astype(np.uint8)) & 1 == 1


def grow_triples(docs: DataFrame, frequent: np.ndarray, prefixes: np.ndarray, contested: np.ndarray, least: int) -> DataFrame:
    """Triples of two frequent pairs that start with one of ``prefixes`` or end with a contested pair."""

    def count(part: Slice) -> Iterator[pa.RecordBatch]:
        pairs, _ = part.runs(2)
        keys, whole = part.runs(3)
        head, tail = pairs[: len(keys)], pairs[1 : len(keys) + 1]
        wanted = (_has(prefixes, head) & _has(frequent, tail)) | (_has(contested, tail) & _has(frequent, head))
        yield part.count(3, keys, whole & wanted)

    return _counted(docs, count, least)


def score(a: str, l: str, r: str) -> Column:
    """a * a / (l * r) in millionths, rounded down; exact for counts up to 10 ** 15."""
    x, y, z = (f"CAST({c} AS DECIMAL(15, 0))" for c in (a, l, r))
    return F.expr(f"(CAST({x} * {x} AS DECIMAL(30, 0)) * CAST(1000000 AS DECIMAL(7, 0))) DIV ({y} * {z})")


def _cut(k: int, l: str, r: str) -> Column:
    """A cut after k words; the smallest of several is the worst, and of equal ones the first."""
    return F.struct(score("a", l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))


def _score_pairs(counts: DataFrame) -> DataFrame:
    words = counts.where("size = 1")
    first, second = (words.select("lang", F.col("phrase").alias(w), F.col("n").alias(c)) for w, c in (("w1", "l"), ("w2", "r")))
    pairs = counts.where("size = 2").select("lang", "phrase", "pair", F.col("n").alias("a"), F.split_part("phrase", F.lit(" "), F.lit(1)).alias("w1"), F.split_part("phrase", F.lit(" "), F.lit(2)).alias("w2"))
    scored = pairs.join(first, ["lang", "w1"]).join(second, ["lang", "w2"])
    return scored.select("lang", "phrase", "pair", "a", "l", "r", score("a", "l", "r").alias("score"), F.expr("a * 1000000 DIV l").alias("bound"))


def _score_triples(found: DataFrame, pairs: DataFrame) -> DataFrame:
    """Triples with their worst cut; ``head`` and ``tail`` are the pairs inside."""
    tail = F.substring("phrase", F.instr("phrase", F.lit(" ")) + 1, F.length("phrase"))
    triples = found.select("lang", "phrase", F.col("n").alias("a"), F.substring_index("phrase", " ", 2).alias("head"), tail.alias("tail"))
    heads = pairs.select("lang", F.col("phrase").alias("head"), F.col("l").alias("n1"), F.col("a").alias("n12"))
    tails = pairs.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("n23"), F.col("r").alias("n3"))
    joined = triples.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
    return joined.select("lang", "phrase", "a", "head", "tail", F.least(_cut(1, "n1", "n23"), _cut(2, "n12", "n3")).alias("cut")).select("lang", "phrase", "a", "head", "tail", "cut.l", "cut.r", "cut.score")


def _floors(pairs: DataFrame, rank: int) -> DataFrame:
    """Per language: the score of the pair at ``rank``, or 0 if there are fewer; scores are whole numbers up to a million."""
    seen = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    ranked = pairs.groupBy("lang", "score").count().withColumn("seen", seen)
    return ranked.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("seen") >= rank, F.col("score"))), F.lit(0)).alias("floor"))


def _best(phrases: DataFrame, count: int, parts: int = 32) -> DataFrame:
    """The first ``count`` of each language, first within parts of it and then among those left."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    left = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= count)
    return left.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= count)


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", count: int = 2000, least: int = 10, inside: int = 50) -> DataFrame:
    """The ``count`` best phrases of two or three words of each language that occur at least ``least`` times.

    A pair goes if a triple around it occurs in at least ``inside`` percent of
    its places. Returns lang, rank, phrase, a, l, r, n and score, where n is the
    number of words of the language.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts = count_pairs(docs, frequent_hashes(docs, least), least).checkpoint()
    pairs = _score_pairs(counts).checkpoint()
    frequent, todo, rank, settled = _bitmap(pairs), pairs, 2 * count, []
    while not todo.isEmpty():
        floors = _floors(todo, rank)
        todo = todo.join(floors, "lang")
        contested = todo.where("score >= floor")
        found = grow_triples(docs, frequent, _bitmap(todo.where("bound >= floor")), _bitmap(contested), least)
        triples = _score_triples(found, pairs).checkpoint()
        around = reduce(DataFrame.unionByName, (triples.select("lang", F.col(c).alias("phrase"), "a") for c in ("head", "tail")))
        around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
        alone = contested.join(around, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {inside} * a")
        columns = ["lang", "phrase", "a", "l", "r", "score", "floor"]
        left = alone.select(columns).unionByName(triples.join(floors, "lang").where("score >= floor").select(columns))
        done = left.groupBy("lang", "floor").count().where(f"count >= {count} OR floor = 0").select("lang").union(floors.where("floor = 0").select("lang")).distinct().checkpoint()
        settled.append(_best(left.join(done, "lang", "left_semi"), count))
        todo = todo.join(done, "lang", "left_anti").drop("floor").checkpoint()
        rank *= 4
    best = reduce(DataFrame.unionByName, settled) if settled else _best(pairs.withColumn("floor", F.lit(0)), count)
    total = counts.where("size = 0").select("lang", "n")
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
