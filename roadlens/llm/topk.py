"""Find the rows with the highest inner products, exactly.

Both sides are cut into blocks: each task compares one block of queries with
one block of rows, so memory stays bounded whatever the table holds. Within a
task the rows form ranges with the highest and lowest value of each component.
They bound the score that any row of a range can reach. Each query takes the
ranges in the order of that bound and stops when it falls below the score of
its k-th best row.

Defined cases: vectors that are null, empty, or hold a null, NaN or infinite
component take no part. A component that a shorter vector lacks is zero. A
query never finds rows of its own key; a repeated query row is asked once;
other repeated rows each count. Equal scores go to the smaller key. Rows
without a key take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries and rows that one task compares, and rows in a range.
QUERY_BLOCK, ROW_BLOCK, RANGE = 4096, 8192, 256

_FOUND = "query_id bigint, vector binary, vec_id bigint, score bigint"


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query position, row position and score of the k best rows of each query; ``row_ids`` ascend."""
    wide = max(queries.shape[1], rows.shape[1])
    queries, rows = (np.pad(x, ((0, 0), (0, wide - x.shape[1]))) for x in (queries, rows))
    if wide * float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) < 2**53:
        queries, rows = queries.astype(np.float64), rows.astype(np.float64)  # whole numbers stay exact, products are fast
    edges = np.arange(0, len(rows), RANGE)
    high, low = np.maximum.reduceat(rows, edges), np.minimum.reduceat(rows, edges)
    bound = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bound, axis=1, kind="stable")
    best = [np.zeros(0, np.int64)] * 2 + [np.zeros(0, queries.dtype)]
    kth = np.full(len(queries), -np.inf)
    for turn in range(len(edges)):
        block = order[:, turn]
        open_ = bound[np.arange(len(queries)), block] >= kth
        if not open_.any():
            break
        found = [best]
        for b in np.unique(block[open_]):
            who = np.flatnonzero(open_ & (block == b))
            own = slice(edges[b], edges[b] + RANGE)
            scores = queries[who] @ rows[own].T
            allowed = row_ids[own] != query_ids[who, None]
            good = allowed & (scores >= kth[who, None])
            if scores.shape[1] > 4 * k:
                least = np.partition(np.where(allowed, scores, scores.min() - 1), -k, axis=1)[:, -k]
                good &= scores >= least[:, None]
            q, r = np.nonzero(good)
            found.append([who[q], r + edges[b], scores[q, r]])
        q, r, s = (np.concatenate(x) for x in zip(*found, strict=True))
        keep = np.lexsort((row_ids[r], -s, q))
        q, r, s = q[keep], r[keep], s[keep]
        first = np.searchsorted(q, np.arange(len(queries)))
        top = np.arange(len(q)) - first[q] < k
        best = [q[top], r[top], s[top]]
        count = np.bincount(best[0], minlength=len(queries))
        full = count == k
        kth[full] = best[2][np.cumsum(count)[full] - 1]
    return best[0], best[1], best[2].astype(np.int64)


def top_rows(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """For each row where ``is_query`` holds, the k other rows with the highest inner product.

    ``vector`` is an array of whole numbers. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``.
    """
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<bigint>").alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", F.isnull))
    queries = rows.where("asks").select("id", "vector").distinct()
    across, down = (max(1, -(-n // size)) for n, size in ((rows.count(), ROW_BLOCK), (queries.count(), QUERY_BLOCK)))
    part = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n))
    asked = queries.withColumn("cell", F.explode(F.transform(F.sequence(F.lit(0), F.lit(across - 1)), lambda c: c * down + part(down))))
    given = rows.select("id", "vector").withColumn("cell", F.explode(F.transform(F.sequence(F.lit(0), F.lit(down - 1)), lambda c: part(across) * down + c)))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.binary(), pa.int64(), pa.int64())], names=["query_id", "vector", "vec_id", "score"])
        right = right.sort_by("id")
        ids, own = right.column("id").to_numpy(), left.column("id").to_numpy()
        matrix = _matrix(left)
        q, r, s = search(matrix, own, _matrix(right), ids, k)
        names = np.array([v.tobytes() for v in matrix], dtype=object)
        return pa.table([pa.array(own[q]), pa.array(names[q], pa.binary()), pa.array(ids[r]), pa.array(s)], names=["query_id", "vector", "vec_id", "score"])

    found = asked.groupBy("cell").cogroup(given.groupBy("cell")).applyInArrow(compare, _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id", "vector").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
