"""Turn documents into fill-in-the-middle training texts, and back.

A document is cut at two places, drawn from a hash of its key, into prefix,
middle and suffix, and written so that a model sees prefix and suffix before
the middle. Cuts fall between units: characters, words or lines.

To find the cuts, the texts of a batch are divided into blocks of a fixed size.
A Fenwick tree over the blocks stores how many units and how many code points
each range of blocks begins. A descent by halving steps leads every cut to its
block, and only that block is searched for the exact place.

Defined cases: a null text is an empty one. Empty texts, those that hold a
marker, and a drawn share of the rest stay as they are (form ``plain``). A null
key counts as an empty one. Rows are kept as they are, repeated ones too, and
result columns replace columns of the same name.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tokens import BETWEEN_SPACES, slices, text_buffer

#: Bytes in a block.
BLOCK = 256


class Markers(NamedTuple):
    """What stands before each part of a rearranged text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def _characters(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _words(data: np.ndarray) -> np.ndarray:
    inside = BETWEEN_SPACES[data]
    return inside & ~np.r_[False, inside[:-1]]


def _lines(data: np.ndarray) -> np.ndarray:
    return np.r_[False, data[:-1] == 0x0A]


#: For each kind of unit: at which bytes one begins. White space belongs to the word before it.
UNITS = {"characters": _characters, "words": _words, "lines": _lines}


class BlockTree:
    """Fenwick tree over blocks of bytes; each node sums up ``marks`` (one row per kind) over its range of blocks."""

    def __init__(self, marks: np.ndarray):
        kinds, size = marks.shape
        self.size, self.blocks = size, -(-size // BLOCK)
        self.marks = np.zeros((kinds, self.blocks + 1, BLOCK), bool)  # one empty block more, for cuts at the very end
        self.marks.reshape(kinds, -1)[:, :size] = marks
        self.top = 1 << max(0, self.blocks.bit_length() - 1)
        self.tree = np.zeros((kinds, self.blocks + 1), np.int64)
        self.tree[:, 1:] = self.marks[:, :-1].sum(axis=2)
        step = 1
        while step < self.blocks:  # each level adds the lower half of a range to its node
            nodes = np.arange(2 * step, self.blocks + 1, 2 * step)
            self.tree[:, nodes] += self.tree[:, nodes - step]
            step *= 2

    def find(self, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the mark of the first kind stands that comes after ``skip`` others, and the marks of the second kind before it."""
        block, left, other, step = np.zeros(len(skip), np.int64), skip.copy(), np.zeros(len(skip), np.int64), self.top
        while step:
            ahead = np.minimum(block + step, self.blocks)
            go = (block + step <= self.blocks) & (self.tree[0, ahead] <= left)
            left -= np.where(go, self.tree[0, ahead], 0)
            other += np.where(go, self.tree[1, ahead], 0)
            block += np.where(go, step, 0)
            step //= 2
        inside = self.marks[:, block]
        at = (np.cumsum(inside[0], axis=1) > left[:, None]).argmax(axis=1)
        other += (inside[1] & (np.arange(BLOCK) < at[:, None])).sum(axis=1)
        return np.minimum(block * BLOCK + at, self.size), other


def cut_points(text: pa.Array, first: np.ndarray, second: np.ndarray, unit: str = "characters") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the code points in its prefix and middle; the draws say after how many units to cut."""
    data, at = text_buffer(text)
    starts = UNITS[unit](data) if len(data) else np.zeros(0, bool)
    starts[at[:-1][np.diff(at) > 0]] = True  # a text begins with a unit
    tree = BlockTree(np.stack([starts, _characters(data)]))
    before = np.r_[0, np.cumsum(starts)][at]
    count = np.diff(before)
    low, high = np.sort([first % (count + 1), second % (count + 1)], axis=0)
    begin, cut, end = (tree.find(before[:-1] + k)[1] for k in (np.zeros_like(low), low, high))
    return count, cut - begin, end - cut


def _draw(seed: int, key: str, k: int) -> Column:
    """The k-th 32-bit number of the hash of seed and key."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digits, 8 * k + 1, 8), 16, 10).cast("bigint")


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", unit: str = "characters", seed: int = 1, percent: int = 90, suffix_first: int = 20, markers: Markers = Markers()
) -> DataFrame:
    """Rearrange ``percent`` of the documents, of which ``suffix_first`` percent begin with the suffix.

    Adds ``n_units``, ``form`` (plain, psm for prefix-suffix-middle, or spm for
    suffix-prefix-middle), ``prefix_chars`` and ``middle_chars`` in code points
    (null for plain texts), and the rearranged text as ``infill``.
    """

    @F.arrow_udf("struct<n bigint, prefix int, middle int>")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        parts = [np.zeros((3, 0), np.int64)]
        for part in slices([pa.record_batch([texts, first, second], ["text", "first", "second"])]):
            parts.append(np.array(cut_points(part["text"], part["first"].to_numpy(), part["second"].to_numpy(), unit)))
        n, prefix, middle = np.concatenate(parts, axis=1)
        return pa.StructArray.from_arrays([pa.array(n), pa.array(prefix, pa.int32()), pa.array(middle, pa.int32())], ["n", "prefix", "middle"])

    at = "_cut"
    while at in docs.columns:
        at += "_"
    whole = F.coalesce(F.col(text), F.lit(""))
    held = [F.contains(whole, F.lit(m)) for m in markers]
    form = (
        F.when((whole == "") | held[0] | held[1] | held[2] | (_draw(seed, key, 2) % 100 >= percent), "plain")
        .when(_draw(seed, key, 3) % 100 < suffix_first, "spm")
        .otherwise("psm")
    )
    prefix, middle = F.col(f"{at}.prefix"), F.col(f"{at}.middle")
    parts = F.substring(whole, F.lit(1), prefix), F.substring(whole, prefix + 1, middle), F.substring(whole, prefix + middle + 1, F.length(whole))
    p, s, m = map(F.lit, markers)
    out = docs.withColumn(at, cut(F.col(text), _draw(seed, key, 0), _draw(seed, key, 1))).withColumn("form", form)
    moved = F.col("form") != "plain"
    return out.withColumns({
        "n_units": F.col(f"{at}.n"),
        "prefix_chars": F.when(moved, prefix.cast("bigint")),
        "middle_chars": F.when(moved, middle.cast("bigint")),
        "infill": F.when(F.col("form") == "psm", F.concat(p, parts[0], s, parts[2], m, parts[1])).when(F.col("form") == "spm", F.concat(s, parts[2], p, parts[0], m, parts[1])).otherwise(whole),
    }).drop(at)


def restore(infill: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The document that a rearranged text was made from."""

    def parts(one: str, two: str) -> tuple[Column, Column, Column]:
        """What follows the first marker, the second and the third."""
        head, last = F.substring_index(infill, two, 1), F.substring_index(infill, markers.middle, -1)
        rest = F.length(infill) - F.length(head) - F.length(last) - len(two) - len(markers.middle)
        return F.substring(head, F.lit(len(one) + 1), F.length(head)), F.substring(infill, F.length(head) + len(two) + 1, rest), last

    prefix, suffix, middle = parts(markers.prefix, markers.suffix)
    late_suffix, late_prefix, late_middle = parts(markers.suffix, markers.prefix)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(late_prefix, late_middle, late_suffix)).otherwise(infill)
