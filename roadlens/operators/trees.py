"""Boosted classification trees for tables of a few thousand to a few hundred thousand labelled rows.

Trees are grown level by level on binned features, with logistic loss and
second-order gains. A missing value goes to the side of a split that gains
more. One fit is one task's work; many fits run side by side. All trees of a
model lie in four arrays in which the children of node k are 2k + 1 and 2k + 2.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Value ranges that a feature is cut into, and the weight that shrinks leaves.
BINS, SHRINK = 64, 1.0
#: Rows that are sent down all trees at once.
WALK_ROWS = 1000


@dataclass
class Trees:
    """``feature`` is -1 at a leaf; all arrays are trees x nodes."""

    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    value: np.ndarray

    def walk(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Node of each row in each tree, from the roots down until every row stands at a leaf; NaN is a missing value."""
        tree, node = np.arange(len(self.feature)), np.zeros((len(rows), len(self.feature)), np.int64)
        yield node
        while True:
            feature = self.feature[tree, node]
            if (feature < 0).all():
                return
            seen = np.take_along_axis(rows, np.maximum(feature, 0), axis=1)
            left = np.where(np.isnan(seen), self.missing_left[tree, node], seen < self.threshold[tree, node])
            node = np.where(feature < 0, node, 2 * node + np.where(left, 1, 2))
            yield node

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        out, tree = np.zeros(len(x)), np.arange(len(self.feature))
        for begin in range(0, len(x), WALK_ROWS):
            *_, leaf = self.walk(x[begin : begin + WALK_ROWS])
            out[begin : begin + WALK_ROWS] = 1 / (1 + np.exp(-self.value[tree, leaf].sum(axis=1)))
        return out

    def pack(self) -> bytes:
        file = io.BytesIO()
        np.savez_compressed(file, **vars(self))
        return file.getvalue()

    @classmethod
    def unpack(cls, data: bytes) -> Trees:
        return cls(**np.load(io.BytesIO(data)))


def _binned(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each value (features x rows), 0 if missing, and the lower edge of each bin from 2 on."""
    code, edges = np.zeros(x.shape[::-1], np.uint8), np.full((x.shape[1], BINS), np.inf)
    for f in range(x.shape[1]):
        column = np.ascontiguousarray(x[:, f])
        missing = np.isnan(column)
        known = np.unique(column[~missing])
        if len(known) > BINS - 1:
            known = np.unique(np.quantile(column[~missing], np.linspace(0, 1, BINS - 1)))
        cuts = (known[1:] + known[:-1]) / 2
        edges[f, : len(cuts)] = cuts
        code[f] = np.where(missing, 0, 1 + np.searchsorted(cuts, column, side="right"))
    return code, edges


def _sums(code: np.ndarray, columns: np.ndarray, rows: np.ndarray, at: np.ndarray, nodes: int, *values: np.ndarray) -> list[np.ndarray]:
    """Each of ``values``, one for each of ``rows``, summed by node, column and bin.

    Many rows are added up for two columns at once, by pairs of bins, and the pairs then for each column.
    """
    width, whole = BINS + 1, len(rows) == code.shape[1]
    out = [np.empty((nodes, len(columns), width)) for _ in values]
    first, together = at * width, 2 if len(rows) >= nodes * width**2 else 1
    for k in range(0, len(columns), together):
        bins = [code[c] if whole else code[c].take(rows) for c in columns[k : k + together]]
        cell = first + bins[0]
        if len(bins) == 2:
            cell *= width
            cell += bins[1]
        for sums, value in zip(out, values):
            added = np.bincount(cell, value, minlength=nodes * width ** len(bins)).reshape(nodes, *[width] * len(bins))
            if len(bins) == 2:
                sums[:, k], sums[:, k + 1] = added.sum(axis=2), added.sum(axis=1)
            else:
                sums[:, k] = added
    return out


def grow(
    x: np.ndarray, y: np.ndarray, max_depth: int, subsample: float, colsample_bytree: float, colsample_bylevel: float,
    learning_rate: float, rounds: int, min_child_weight: float, seed: int, counts: np.ndarray | float = 1.0,
) -> Trees:
    """Fit trees to rows ``x`` with labels 0 and 1, each counted ``counts`` times; the same seed gives the same trees."""
    rng, (code, edges) = np.random.default_rng(seed), _binned(x)
    width, nodes, flat = x.shape[1], 2 ** (max_depth + 1) - 1, code.ravel()
    trees = Trees(np.full((rounds, nodes), -1, np.int16), np.zeros((rounds, nodes)), np.zeros((rounds, nodes), bool), np.zeros((rounds, nodes)))
    margin = np.zeros(len(y))
    share = lambda part, of: max(1, round(part * of))
    for t in range(rounds):
        chance = 1 / (1 + np.exp(-margin))
        drawn = rng.random(len(y)) < subsample if subsample < 1 else np.ones(len(y), bool)
        slope, weight = np.where(drawn, counts * (chance - y), 0), np.where(drawn, counts * chance * (1 - chance), 0)
        for_tree = rng.choice(width, share(colsample_bytree, width), replace=False)
        # ``at`` is the place in ``here``, the nodes of a level, of each row that may still go down.
        node, open_ = np.zeros(len(y), np.int64), np.arange(len(y))
        here, at = np.zeros(1, np.int64), node
        for _ in range(max_depth):
            columns = np.sort(rng.choice(for_tree, share(colsample_bylevel, len(for_tree)), replace=False))
            if not len(open_):
                continue
            rows, place = open_, at
            if subsample < 1:  # the others only follow the splits
                seen = np.flatnonzero(drawn.take(open_))
                rows, place = open_.take(seen), at.take(seen)
            g, h = _sums(code, columns, rows, place, len(here), slope.take(rows), weight.take(rows))
            all_g, all_h = g.sum(axis=2, keepdims=True), h.sum(axis=2, keepdims=True)
            parent, upto = all_g**2 / (all_h + SHRINK), [np.cumsum(v[:, :, 1:], axis=2) for v in (g, h)]
            gains = []
            for missing_left in (False, True):
                left_g, left_h = (u + v[:, :, :1] for u, v in zip(upto, (g, h))) if missing_left else upto
                right_g, right_h = all_g - left_g, all_h - left_h
                gain = left_g * left_g / (left_h + SHRINK) + right_g * right_g / (right_h + SHRINK) - parent
                gain[np.minimum(left_h, right_h) < min_child_weight] = 0
                gains.append(gain)
            best = np.stack(gains, axis=1).reshape(len(here), -1)
            pick = best.argmax(axis=1)
            split = best[np.arange(len(here)), pick] > 1e-9
            missing_left, column, cut = np.unravel_index(pick, (2, len(columns), BINS))
            own = here[split]
            trees.feature[t, own] = columns[column[split]]
            trees.threshold[t, own] = edges[columns[column[split]], cut[split]]
            trees.missing_left[t, own] = missing_left[split] == 1
            if not split.all():
                going = split.take(at)
                stay, go = np.flatnonzero(~going), np.flatnonzero(going)
                node[open_.take(stay)] = here.take(at.take(stay))
                open_, at = open_.take(go), at.take(go)
            mine = flat.take((columns[column] * len(y)).take(at) + open_)
            right = mine > (cut + 1).astype(np.uint8).take(at)
            right |= (mine == 0) & (missing_left == 0).take(at)
            at = (2 * (np.cumsum(split) - 1)).take(at) + right
            here = np.stack([2 * own + 1, 2 * own + 2], axis=1).ravel()
        node[open_] = here.take(at)
        g, h = (np.bincount(node, v, minlength=nodes) for v in (slope, weight))
        trees.value[t] = np.where(trees.feature[t] < 0, -learning_rate * g / (h + SHRINK), 0)
        margin += trees.value[t, node]
    return trees
