"""Score texts for abuse by a learned lexicon that also catches misspelled terms.

The lexicon holds the words, and the beginnings shared by several words, that
labelled toxic texts use and others do not. It is a trie. A Levenshtein
automaton, which allows one letter to be changed, added or left out, walks it
together with the words of a batch of texts. These form a trie too, so words
that begin alike are followed only once.

What surrounds a found term decides what it means: the words near it may put
it in quotation marks. A logistic model, fitted on the labelled texts, weighs
open use and quotation. A term is only matched with an edit if its near
spellings do not turn up in clean texts.

Defined cases: a null or empty text has no term and gets the score of a text
without terms. Without toxic examples every score is below one half. Rows are
kept as they are; result columns replace columns of the same name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.tokens import _LOWER, ALPHANUMERIC, Words, hash_spans, slices, split_words, text_buffer, with_columns

#: Labelled texts to learn from, the bytes they may have in all, and how many toxic ones of them a term must stand in.
SAMPLE_ROWS, SAMPLE_BYTES, LEAST_TEXTS = 20_000, 128 << 20, 3
#: Share of the words of one frequency that may be terms by mere luck.
MOST_LUCKY = 0.2
#: Letters of the shortest term, and of the shortest one that may be misspelled.
SHORTEST, SHORTEST_MISSPELLED = 4, 5
#: Words on either side of a term among which quotation marks count.
CONTEXT = 6

#: Digits and signs that stand in for letters.
_STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
_FOLDED = _LOWER.copy()
for _digit, _letter in _STAND_INS.items():
    _FOLDED[ord(_digit)] = ord(_letter)
#: Stands for every letter that no term has.
_OTHER = 0xFFFF


def _text_words(texts: pa.Array, toxic: np.ndarray) -> Iterator[tuple[set[str], bool]]:
    """The distinct words of each text with its label; copies of a text count once."""
    seen = set()
    for k in range(0, len(texts), 1000):
        words = split_words(texts.slice(k, 1000), ALPHANUMERIC, lower=True)
        raw = words.data.tobytes()
        for i, (low, high) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            if low == high or (mark := hash(raw[words.start[low] : words.end[high - 1]])) in seen:
                continue
            seen.add(mark)
            yield {raw[a:b].decode() for a, b in zip(words.start[low:high].tolist(), words.end[low:high].tolist(), strict=True) if b - a <= 64}, bool(toxic[k + i])


def learn_terms(texts: pa.Array, toxic: np.ndarray, least: int = LEAST_TEXTS, purity: float = 0.95) -> list[tuple[str, bool]]:
    """Terms of toxic texts as (letters, open end); an open end stands for any continuation.

    A term stands in at least ``least`` toxic texts. A rare word may stand in
    toxic texts only by luck; words of a frequency at which this explains more
    than a fifth of them are left out. Clean texts are only searched for what
    toxic texts have, which keeps counts small.
    """
    bad: Counter = Counter()
    count, used = [0, 0], [0, 0]
    for words, label in _text_words(texts.filter(pa.array(toxic > 0)), toxic[toxic > 0]):
        count[label] += 1
        used[label] += len(words)
        bad.update(w for w in words if len(w) >= SHORTEST)
    begins: Counter = Counter()
    kinds: Counter = Counter()
    size, open_ = SHORTEST, [*bad.items()]
    while open_:  # a beginning is only as frequent as the shorter ones within it
        longer: Counter = Counter()
        for word, n in open_:
            longer[word[:size]] += n
            kinds[word[:size]] += 1
        begins.update({b: n for b, n in longer.items() if n >= least})
        open_ = [(word, n) for word, n in open_ if len(word) > size and longer[word[:size]] >= least]
        size += 1
    good: Counter = Counter()
    good_begins: Counter = Counter()
    for words, label in _text_words(texts.filter(pa.array(toxic == 0)), toxic[toxic == 0]):
        count[label] += 1
        used[label] += len(words)
        for word in words:
            if word in bad:
                good[word] += 1
            for size in range(SHORTEST, len(word) + 1):
                if word[:size] not in begins:
                    break
                good_begins[word[:size]] += 1
    share = max(1.0, count[True] / max(1, count[False]))
    pure = lambda n, clean: n >= least and n >= purity * (n + clean * share)
    lucky, chance = set(), used[True] / max(1, sum(used))
    times, toxic_only = Counter(n + good[w] for w, n in bad.items()), Counter(n for w, n in bad.items() if not good[w])
    for n, own in toxic_only.items():  # of words in n texts, some of them toxic, so many would be in toxic ones only
        if times[n] * chance**n / (1 - (1 - chance) ** n) > MOST_LUCKY * own:
            lucky.add(n)
    found: dict[tuple[str, bool], int] = {}
    for word, n in bad.items():
        stem = next((b for k in range(SHORTEST, len(word)) if kinds[b := word[:k]] >= 8 and pure(begins[b], good_begins[b])), None)
        if stem:
            found[stem, True] = begins[stem]
        elif pure(n, good[word]) and n not in lucky:
            found[word, False] = n
    return sorted(found, key=lambda t: (-found[t], t))


def _letters(words: Words, which: np.ndarray, most: int) -> np.ndarray:
    """The first ``most`` letters of some words, a row for each word, filled up with zeros."""
    size = np.minimum(words.end[which] - words.start[which], 4 * most)
    first = np.cumsum(size) - size
    data = words.data[np.repeat(words.start[which] - first, size) + np.arange(size.sum())]
    begins = (data & 0xC0) != 0x80
    letter = np.cumsum(begins) - 1  # the letter that each byte belongs to
    code = _FOLDED[data[begins]].astype(np.uint32)
    for k in (1, 2, 3):  # the later bytes of a letter outside ASCII
        later = np.flatnonzero(begins[:-k]) if len(data) > k else np.zeros(0, np.int64)
        later = later[letter[later + k] == letter[later]]
        code[letter[later]] |= data[later + k].astype(np.uint32) << np.uint32(8 * k)
    row = np.repeat(np.arange(len(which)), size)[begins]
    count = np.bincount(row, minlength=len(which))
    place = np.arange(len(code)) - (np.cumsum(count) - count)[row]
    out = np.zeros((len(which), most), np.uint32)
    kept = place < most
    out[row[kept], place[kept]] = code[kept]
    return out


def _ranges(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from ``first`` on, ``count`` of them, with the range that each belongs to."""
    owner = np.repeat(np.arange(len(first)), count)
    return np.arange(len(owner)) + np.repeat(first - np.cumsum(count) + count, count), owner


class Trie:
    """Words as a tree of letters; node 0 is the root, and children are in order of their letters.

    ``order`` lists the given rows as the tree has them: the words below a node
    stand at ``low`` to ``high``, those that end there first, ``ends`` of them.
    """

    def __init__(self, letters: np.ndarray):
        count, depth = letters.shape
        self.order = np.argsort(np.ascontiguousarray(letters.astype(">u2")).view(f"S{2 * depth}").ravel(), kind="stable") if count else np.zeros(0, np.int64)
        rows = np.concatenate([letters[self.order], np.zeros((count, 1), letters.dtype)], axis=1)
        low, high, letter, parent = [np.zeros(1, np.int64)], [np.full(1, count)], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
        ends, new, above, nodes = [np.full(1, (rows[:, 0] == 0).sum())], np.zeros(count, bool), np.zeros(count, np.int64), 1
        new[:1] = True
        for k in range(depth):
            new[1:] |= rows[1:, k] != rows[:-1, k]
            at = np.flatnonzero(new & (rows[:, k] > 0))
            own = np.cumsum(new & (rows[:, k] > 0)) - 1
            inside = rows[:, k] > 0
            size = np.bincount(own[inside], minlength=len(at))
            low.append(at)
            high.append(at + size)
            letter.append(rows[at, k].astype(np.int64))
            parent.append(above[at])
            ends.append(np.bincount(own[inside & (rows[:, k + 1] == 0)], minlength=len(at)))
            above = own + nodes
            nodes += len(at)
        self.low, self.high, self.letter, self.ends = (np.concatenate(x) for x in (low, high, letter, ends))
        up = np.concatenate(parent)
        self.edges = (up[1:] << 16) | self.letter[1:]  # in ascending order
        self.children = np.bincount(up[1:], minlength=nodes)
        self.first = np.cumsum(self.children) - self.children + 1

    def step(self, node: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The child by a letter, and whether there is one."""
        if not len(self.edges):
            return node, np.zeros(len(node), bool)
        edge = (node << 16) | letter
        at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
        return at + 1, self.edges[at] == edge


def walk(terms: Trie, words: Trie) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run the automaton over both trees: yields pairs of nodes that spell the same, with the edits used (0 or 1)."""
    t, w, edits = (np.zeros(1, np.int64) for _ in range(3))
    while len(t):
        yield t, w, edits
        below, i = _ranges(terms.first[t], terms.children[t])
        same, there = words.step(w[i], terms.letter[below])
        steps = [(below[there], same[there], edits[i][there])]
        free = edits == 0
        t, w = t[free], w[free]
        below, i = _ranges(terms.first[t], terms.children[t])
        beside, j = _ranges(words.first[w], words.children[w])
        steps += [(below, w[i], np.ones(len(below), np.int64)), (t[j], beside, np.ones(len(beside), np.int64))]  # a letter left out, or added
        beside, j = _ranges(words.first[w[i]], words.children[w[i]])
        changed = terms.letter[below[j]] != words.letter[beside]
        steps.append((below[j][changed], beside[changed], np.ones(changed.sum(), np.int64)))
        t, w, edits = (np.concatenate(x) for x in zip(*steps, strict=True))


class Lexicon:
    """All terms as a trie, with what each of them allows."""

    def __init__(self, terms: list[tuple[str, bool]], strict: frozenset[int] = frozenset()):
        """``strict`` are the positions of terms that count only as they are spelled, as open-ended ones always do."""
        words = split_words(pa.array([term for term, _ in terms], pa.string()), ALPHANUMERIC)
        self.most = max((len(term) for term, _ in terms), default=0) + 2  # with room for one more letter, and to see that a word goes on
        letters = _letters(words, np.arange(len(terms)), self.most)
        self.alphabet = np.unique(np.append(letters, 0))[: _OTHER - 1]
        self.trie = Trie(self._numbered(letters))
        self.open = np.array([o for _, o in terms], bool)[self.trie.order]
        loose = ~np.array([o for _, o in terms], bool) & ((letters > 0).sum(axis=1) >= SHORTEST_MISSPELLED)
        loose[list(strict)] = False
        self.loose = loose[self.trie.order]

    def _numbered(self, letters: np.ndarray) -> np.ndarray:
        """Letters by their place in the alphabet of the terms."""
        at = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == letters, at, _OTHER)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words that are terms as spelled; and those one edit away from a term, with each such term."""
        which = np.flatnonzero(words.end - words.start >= SHORTEST)
        _, first, own = np.unique(hash_spans(words.data, words.start[which], words.end[which]), return_index=True, return_inverse=True)
        trie = Trie(self._numbered(_letters(words, which[first], self.most)))
        exact, near = np.zeros(len(first), bool), [np.zeros((2, 0), np.int64)]
        for t, w, edits in walk(self.trie, trie):
            ends = self.trie.ends[t] > 0
            t, w, edits = t[ends], w[ends], edits[ends]
            term, i = _ranges(self.trie.low[t], self.trie.ends[t])
            begins = self.open[term] & (edits[i] == 0)
            exact[_ranges(trie.low[w[i]][begins], (trie.high - trie.low)[w[i]][begins])[0]] = True
            whole = ~self.open[term] & (edits[i] == 0)
            exact[_ranges(trie.low[w[i]][whole], trie.ends[w[i]][whole])[0]] = True
            close = self.loose[term] & (edits[i] == 1)
            word, j = _ranges(trie.low[w[i]][close], trie.ends[w[i]][close])
            near.append(np.stack([word, term[close][j]]))
        word, term = np.unique(np.concatenate(near, axis=1), axis=1)
        word, term = word[~exact[word]], term[~exact[word]]
        place = np.empty(len(first), np.int64)
        place[trie.order] = np.arange(len(first))
        place = place[own]  # of each word in the tree
        several = np.bincount(word, minlength=len(first))
        found = np.flatnonzero(several[place])
        pair, i = _ranges((np.cumsum(several) - several)[place[found]], several[place[found]])
        return which[exact[place]], which[found[i]], self.trie.order[term[pair]]


_MARK = re.compile('["“”„«»]')


def _quoted(before: str, after: str) -> bool:
    """Whether a quotation opens before a term and closes after it."""
    return len(_MARK.findall(before)) % 2 == 1 and bool(_MARK.search(after))


def features(column: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Per text: how much open and how much quoted use of terms it has, each as log(1 + count)."""
    words = split_words(column, ALPHANUMERIC)
    out = np.zeros((len(column), 2))
    _, at = text_buffer(column)
    for h in np.union1d(*lexicon.find(words)[:2]):
        i = words.row[h]
        first, last = max(words.bounds[i], h - CONTEXT), min(words.bounds[i + 1] - 1, h + CONTEXT)
        low = at[i] if first == words.bounds[i] else words.end[first - 1]
        high = at[i + 1] if last == words.bounds[i + 1] - 1 else words.start[last + 1]
        around = (words.data[low : words.start[h]], words.data[words.end[h] : high])
        out[i, int(_quoted(*(x.tobytes().decode(errors="replace") for x in around)))] += 1
    return np.log1p(out)


class Model:
    """The lexicon with the weights of its features."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray, ridge: float = 0.1):
        parts = [(texts.slice(k, 1000), toxic[k : k + 1000]) for k in range(0, len(texts), 1000)]
        terms = learn_terms(texts, toxic)
        self.lexicon = Lexicon(terms)
        self.lexicon = Lexicon(terms, self._misspelled_in_clean(parts))
        x = np.concatenate([np.zeros((0, 2)), *(features(column, self.lexicon) for column, _ in parts)])
        x = np.column_stack([np.ones(len(x)), x])
        self.weights = np.zeros(3)
        for _ in range(50):  # Newton's method; the penalty keeps the weight of what was never seen at zero
            p = 1 / (1 + np.exp(-x @ self.weights))
            slope = x.T @ (toxic - p) - ridge * self.weights
            self.weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(3), slope)
        if not toxic.any():
            self.weights = np.array([-1.0, 0, 0])

    def _misspelled_in_clean(self, parts: list[tuple[pa.Array, np.ndarray]]) -> frozenset[int]:
        """Positions of terms that clean texts seem to misspell."""
        out: set[int] = set()
        for column, toxic in parts:
            words = split_words(column, ALPHANUMERIC)
            _, near, terms = self.lexicon.find(words)
            out.update(terms[toxic[words.row[near]] == 0].tolist())
        return frozenset(out)

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.weights[0] - features(column, self.lexicon) @ self.weights[1:]))


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", rows: int = SAMPLE_ROWS, most_bytes: int = SAMPLE_BYTES, seed: int = 7) -> Model:
    """Fit on about ``rows`` of the documents that ``labels`` (key, toxic) covers, with ``most_bytes`` of text at most.

    Documents that would take more than a hundredth of these bytes are not
    learned from, so a few very long ones can't crowd out the rest.
    """
    labels = labels.select(key, F.col("toxic").cast("double")).where(F.col("toxic").isNotNull() & F.col(key).isNotNull())
    sample = F.broadcast(labels.where(F.rand(seed) < rows / max(1, labels.count())))
    texts = docs.select(key, F.coalesce(text, F.lit("")).alias("text")).where(F.octet_length("text") <= most_bytes // 100)
    sizes = texts.select(key, F.octet_length("text").alias("size")).join(sample, key)
    seen = F.sum("size").over(Window.orderBy(F.xxhash64(key)))  # over the sample only
    chosen = sizes.select(key, "toxic", seen.alias("seen")).where(F.col("seen") <= most_bytes).select(key, "toxic").distinct()
    found = texts.join(F.broadcast(chosen), key).select("text", "toxic").toArrow()
    return Model(pa.chunked_array(found.column("text").chunks, pa.string()).combine_chunks(), found.column("toxic").to_numpy())


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score``, the chance that a text is toxic."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            yield with_columns(batch, score=pa.array(model.score(batch.column(text))))

    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)
