"""Name the language of a text by how short each language's model can encode it.

Prediction by partial matching: a model counts which byte follows each context
of up to three bytes. An unseen byte costs an escape to the next shorter
context. After training the counts are frozen: one full table has the code
lengths after one byte, and a sparse one, which grows with what the languages
were seen to use, has by how much each longer context changes them. So the exact
code length of a text is a sum of table entries. The shortest code wins.

Defined cases: a null text, or one without a letter, is ``und`` with score 0,
as is every text when there was nothing to learn from. Equal code lengths go
to the first language in alphabetical order. Rows are kept as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tokens import _LOWER, byte_class, slices, text_buffer, with_columns

#: Bytes of text to learn each language from, and how many of its texts are drawn on average at least.
SAMPLE_BYTES, SAMPLE_TEXTS = 1 << 20, 64
#: Bytes that are looked up at once, which bounds memory.
BLOCK = 1 << 17
#: What a key of the sparse table stands for, besides a byte after two others: one after three, or the escape from three.
_FOURTH, _ESCAPE = 1 << 32, 2 << 32

_LETTERS = byte_class([*range(0x41, 0x5B), *range(0x61, 0x7B)])


class CodeLengths:
    """Frozen code lengths, in bits, of each byte after each context, by language."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        #: Code length of each byte after each other byte, and of the escape from each two bytes.
        self.bits = np.zeros((256, 256, len(texts)), np.float32)
        self.escape = np.zeros((1 << 16, len(texts)), np.float32)
        keys, changes = [np.zeros(0, np.int64)], [np.zeros(0)]
        for k, language in enumerate(self.languages):
            x = _LOWER[np.frombuffer("\n".join(["", *texts[language], ""]).encode(), np.uint8)].astype(np.int64)
            chance = self._follow(np.bincount(x, minlength=256)[None], np.full((1, 256), 1 / 256))
            pairs = -np.log2(self._follow(np.bincount(x[:-1] << 8 | x[1:], minlength=1 << 16).reshape(256, 256), chance))
            self.bits[:, :, k] = pairs
            third = x[:-2] << 16 | x[1:-1] << 8 | x[2:]
            grams, bits, change, contexts, escape = self._longer(third, lambda g, own=pairs.ravel(): own[g & 0xFFFF])
            self.escape[contexts, k] = escape
            longer, _, longer_change, contexts, escape = self._longer(third[:-1] << 8 | x[3:], lambda g, known=grams, own=bits: own[np.searchsorted(known, g & 0xFFFFFF)])
            change[np.searchsorted(grams, contexts)] += escape  # three bytes are the context of the next one
            keys.append(np.concatenate([grams, longer + _FOURTH, contexts + _ESCAPE]))
            changes.append(np.concatenate([change, longer_change, escape]))
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        self.keys, start = np.unique(every[order], return_index=True)
        self.start = np.append(start, len(every))
        #: Row of the only key in each slot of a hash table; -1 if a slot has none, -2 if it has several.
        self.shift = 62 - len(self.keys).bit_length()
        slot, row, count = np.unique(self._slot(self.keys), return_index=True, return_counts=True)
        self.row = np.full(1 << (64 - self.shift), -1, np.int32)
        self.row[slot] = np.where(count == 1, row, -2)
        self.language = np.repeat(np.arange(len(texts), dtype=np.int32), [len(x) for x in keys[1:]])[order]
        self.change = np.concatenate(changes)[order].astype(np.float32)

    @staticmethod
    def _longer(seen: np.ndarray, shorter: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, ...]:
        """What a longer context makes of the code lengths that ``shorter`` gives.

        Returns each context with its next byte, their code length and how it
        differs from an escape; and each context with the length of its escape.
        """
        grams, counts = np.unique(seen, return_counts=True)
        contexts, kinds = np.unique(grams >> 8, return_counts=True)
        own, before = np.repeat(np.arange(len(contexts)), kinds), shorter(grams)
        total = np.bincount(own, counts, len(contexts)) + kinds
        left = 1 - np.bincount(own, np.exp2(-before), len(contexts))
        bits, escape = np.log2(total[own] / counts), np.log2(total * left / kinds)
        return grams, bits, bits - before - escape[own], contexts, escape

    @staticmethod
    def _follow(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Chance of each symbol per context: its share, or the escape share spread as the shorter context would."""
        kinds = (counts > 0).sum(axis=1, keepdims=True)
        total = counts.sum(axis=1, keepdims=True) + kinds
        unseen = np.where(counts > 0, 0, shorter)
        left = unseen.sum(axis=1, keepdims=True)
        escape = np.where(left > 0, kinds / np.maximum(total, 1) / np.where(left > 0, left, 1), 0)
        return np.where(total > 0, np.where(counts > 0, counts / np.maximum(total, 1), escape * unseen), shorter)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(self.shift)).astype(np.int64)

    def _add(self, out: np.ndarray, text: np.ndarray, keys: np.ndarray, sign: int = 1) -> None:
        """Add to each text what its keys change in the languages that have them."""
        row = self.row[self._slot(keys)]
        several = np.flatnonzero(row == -2)
        row[several] = np.searchsorted(self.keys, keys[several])
        row[row == len(self.keys)] = -1
        found = (row >= 0) & (self.keys[row] == keys)
        row, text = row[found], text[found]
        first, count = self.start[row], self.start[row + 1] - self.start[row]
        entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        cell = np.repeat(text * out.shape[1], count) + self.language[entry]
        low, high = (int(text[0]), int(text[-1]) + 1) if len(text) else (0, 0)
        sums = np.bincount(cell - low * out.shape[1], self.change[entry], (high - low) * out.shape[1])
        out[low:high] += sign * sums.reshape(high - low, out.shape[1])

    def measure(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Code length of each text data[at[i]:at[i + 1]] in each language; every text begins after a line end."""
        out = np.zeros((len(at) - 1, len(self.languages)))
        if not len(data) or not len(self.keys):
            return out
        for begin in range(0, len(data), BLOCK):
            place = np.arange(begin, min(begin + BLOCK, len(data)))
            text = np.searchsorted(at, place, side="right") - 1
            gram = np.zeros(len(place), np.int64)
            for back in (3, 2, 1, 0):
                gram = gram << 8 | np.where(place - back >= at[text], _LOWER[data[np.maximum(place - back, 0)]], 0x0A)
            first = np.flatnonzero(np.diff(text, prepend=-1))
            bits = self.bits.reshape(1 << 16, -1)[gram & 0xFFFF] + self.escape[gram >> 8 & 0xFFFF]
            out[text[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.float64)
            self._add(out, text, gram & 0xFFFFFF)
            self._add(out, text, gram + _FOURTH)
            last = np.flatnonzero(place + 1 == at[text + 1])  # nothing follows: no escape from there, but one from the line ends before the text
            self._add(out, text[last], (gram[last] & 0xFFFFFF) + _ESCAPE, -1)
            self._add(out, text[last], np.full(len(last), 0x0A0A0A + _ESCAPE))
        return out


def learn(labelled: DataFrame, sample_bytes: int = SAMPLE_BYTES, seed: int = 7) -> CodeLengths:
    """Fit a model on about ``sample_bytes`` of the texts of each ``lang``.

    Of a language with long texts about ``SAMPLE_TEXTS`` are drawn, or all if
    it has fewer, and of each at most a sixteenth of ``sample_bytes`` letters.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = labelled.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size"), F.count("text").alias("texts"))
    share = F.greatest(F.lit(sample_bytes) / F.greatest("size", F.lit(1)), F.lit(SAMPLE_TEXTS) / F.col("texts"))
    drawn = labelled.join(F.broadcast(sizes.select("lang", share.alias("share"))), "lang").where(F.rand(seed) < F.col("share"))
    texts: dict[str, list[str]] = {}
    for r in drawn.select("lang", F.substring("text", 1, max(1, sample_bytes // 16)).alias("text")).toLocalIterator():
        texts.setdefault(r.lang, []).append(r.text)
    return CodeLengths(texts)


def _has_letter(column: pa.Array, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    seen = np.concatenate([[0], np.cumsum(_LETTERS[data])])
    out = seen[at[1:]] > seen[at[:-1]]
    for i in np.flatnonzero(~out & (at[1:] > at[:-1])):
        out[i] = any(map(str.isalpha, column[int(i)].as_py()))
    return out


def name_language(docs: DataFrame, model: CodeLengths, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the share of belief that the code lengths leave to it."""

    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 1 << 20):
            column = batch.column(text)
            data, at = text_buffer(column)
            known = _has_letter(column, data, at) & bool(model.languages)
            best, score = np.zeros(len(batch), int), np.zeros(len(batch))
            if model.languages:
                bits = model.measure(data, at)
                best = bits.argmin(axis=1)
                score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            names = np.array([*model.languages, "und"], dtype=object)[np.where(known, best, -1)]
            yield with_columns(batch, lang_pred=pa.array(names, pa.string()), score=pa.array(np.where(known, score, 0.0)))

    out = docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    return docs.mapInArrow(name, out.schema)
