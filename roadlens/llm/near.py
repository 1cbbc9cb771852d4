"""Link documents whose sets of word shingles have a high Jaccard similarity, exactly.

A set of n shingles can only reach the similarity with a partner that has most
of them. So if both sets are sorted rarest first, their beginnings share a
shingle; if each beginning is longer by some shingles, they share that many
more. How much longer a document's beginning gets follows from the estimated
cost of the candidates it leads to: common shingles make many candidates, and
asking for more shared ones drops most of them before their sets are compared.

How many documents have each shingle is counted over the whole table. Most
documents have so many shingles of their own that their beginning holds nothing
else; these are done. The others are gathered into clusters that share rare
shingles. A cluster is searched in blocks of bounded size, and a pair is only
compared if nothing found so far connects it, so a group of copies costs little
more than one comparison each.

Defined cases: a null or wordless text has no shingles and is linked with
nothing. A text shorter than a shingle is one shingle. Texts with the same set
are linked. Rows that share an id are one document; a row without an id is
linked like any other, and its component has no id if nothing else is in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.components import connect
from roadlens.llm.groups import MESSAGE, NO_ID, ask, deal, group_words, ids, look_up, messages, runs, senders, unpack
from roadlens.llm.tokens import list_column, mix, run_hashes

#: Words in a shingle, and the least similarity in hundredths.
SHINGLE, PERCENT = 5, 75
#: Shingles that a document's beginning may grow by, and the cost of comparing two sets in looked-up shingles.
MOST_MATCHES, COMPARE_COST = 8, 50
#: Documents of a cluster that one task compares with as many others.
BLOCK = 4000

_SIGNATURE = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, matches int, prefix array<bigint>, shingles array<bigint>"
_LINK = "high bigint, low bigint"


class Shingles:
    """The distinct shingles of each document of a group, in order of their hashes."""

    def __init__(self, table: pa.Table, text: str, size: int):
        words, row = group_words(table, text, lower=True)
        count, sizes = max(0, len(words) - size + 1), np.bincount(row, minlength=len(table))
        whole = row[:count] == row[size - 1 :][:count]
        hashes, rows = [run_hashes(words, size)[whole]], [row[:count][whole]]
        starts = np.cumsum(sizes) - sizes
        for length in range(1, size):  # texts shorter than a shingle
            own = np.flatnonzero(sizes == length)
            if len(own):
                hashes.append(mix(run_hashes(words, length)[starts[own]] + np.uint64(length)))
                rows.append(own)
        hashes, rows = np.concatenate(hashes), np.concatenate(rows).astype(np.int32)
        order = np.lexsort((rows, hashes))
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        self.hash, self.row = hashes[new], rows[new]
        at = runs(self.hash)
        self.known, self.docs = self.hash[at], np.diff(np.r_[at, len(self.hash)])
        self.size = np.bincount(self.row, minlength=len(table))


def _short(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Four bytes of a hash that, with its bucket, tell shingles apart well enough to count them."""
    return (keys // np.uint64(buckets)).astype(np.uint32)


def _count(sent: pa.Table) -> pa.Table:
    """Tell each group in how many documents its shingles are, where other groups have them too."""
    keys, docs, grp = unpack(sent, "keys", np.uint32), unpack(sent, "first", np.uint32), senders(sent, np.uint32)
    order = np.argsort(keys, kind="stable")
    at = runs(keys[order])
    size = np.diff(np.r_[at, len(keys)])
    total = np.repeat(np.add.reduceat(docs[order], at), size)
    many = np.repeat(size > 1, size)
    return messages(grp[order][many], sent.column("bucket")[0].as_py(), 0, keys[order][many], total[many].astype(np.uint32), reply=True)


def _signatures(table: pa.Table, replies: pa.Table, key: str, text: str, buckets: int, size: int, percent: int) -> pa.Table:
    """Per document its set's size and identity, and for those that may have a partner the set and its beginning."""
    found, doc = Shingles(table, text, size), ids(table, key)
    docs = found.docs.astype(np.int64)
    bucket, short = (found.known % np.uint64(buckets)).astype(np.uint64), _short(found.known, buckets)
    sizes = [len(x.as_py()) // 4 for x in replies.column("keys")]
    told = (np.repeat(replies.column("bucket").to_numpy(), sizes).astype(np.uint64) << np.uint64(32)) | unpack(replies, "keys", np.uint32)
    order = np.argsort(told)
    at, there = look_up((bucket << np.uint64(32)) | short, told[order])
    docs[there] = unpack(replies, "first", np.uint32)[order][at[there]]
    held = np.repeat(docs, np.diff(np.r_[runs(found.hash), len(found.hash)]))

    n = found.size
    least = -(-n * percent // 100)
    a, b = np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)
    np.add.at(a, found.row, mix(found.hash + np.uint64(1)))
    np.add.at(b, found.row, mix(found.hash ^ np.uint64(0x5851F42D4C957F2D)))
    alone = np.bincount(found.row[held == 1], minlength=len(n))
    open_ = (n > 0) & (alone <= n - least)
    first = np.lexsort((doc, b, a))  # of equal sets only the smallest document carries the set on
    same = np.r_[False, (a[first][1:] == a[first][:-1]) & (b[first][1:] == b[first][:-1])]
    open_[first[same]] = False

    own = open_[found.row]
    hashes, row, held = found.hash[own], found.row[own], held[own]
    by_set = np.argsort(row, kind="stable")
    counts = np.where(open_, n, 0)
    ends = np.cumsum(counts)
    order = np.lexsort((hashes, held, row))
    cost = np.r_[0, np.cumsum(held[order] - 1)]
    begin, most = ends - counts, np.minimum(MOST_MATCHES, np.maximum(least, 1))
    matches, cheapest = np.ones(len(n), np.int64), np.full(len(n), np.inf)
    for m in range(1, MOST_MATCHES + 1):
        looked_up = cost[np.minimum(begin + n - least + m, ends)] - cost[np.minimum(begin, len(cost) - 1)]
        total = np.where(m <= most, looked_up * (1 + COMPARE_COST / m), np.inf)
        matches, cheapest = np.where(total < cheapest, m, matches), np.minimum(total, cheapest)
    place = np.arange(len(order)) - begin[row[order]]
    taken = (place < (n - least + matches)[row[order]]) & (held[order] > 1)
    prefix = np.bincount(row[order][taken], minlength=len(n))
    signed = lambda x: pa.array(x.view(np.int64))
    return pa.table(
        [pa.array(doc), pa.array(n.astype(np.int64)), signed(a), signed(b), pa.array(matches.astype(np.int32)), list_column(signed(hashes[order][taken]), prefix), list_column(signed(hashes[by_set]), counts)],
        names=[x.split()[0] for x in _SIGNATURE.split(", ")],
    )


def _search(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect whatever is connected within a block, without comparing what already is."""
    table = table.sort_by("doc_id")
    doc, n, matches = (table.column(c).to_numpy() for c in ("doc_id", "n_shingles", "matches"))
    part, whole = table.column("part").to_numpy(), table.column("whole").to_numpy()
    prefix, shingles = (table.column(c).combine_chunks() for c in ("prefix", "shingles"))
    at = np.r_[0, np.cumsum(prefix.value_lengths().to_numpy())]
    _, token = np.unique(prefix.flatten().to_numpy(), return_inverse=True)
    owner = np.repeat(np.arange(len(doc)), np.diff(at))
    order = np.argsort(token, kind="stable")
    posting, lists = owner[order], np.r_[runs(token[order]), len(token)]
    own = np.r_[0, np.cumsum(shingles.value_lengths().to_numpy())]
    _, shingle = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    marked = np.zeros(len(shingle) + 1, bool)
    group = np.arange(len(doc))
    for u in range(len(doc)):
        near = [posting[lists[t] : lists[t + 1]] for t in token[at[u] : at[u + 1]]]
        if not near:
            continue
        v, shared = np.unique(np.concatenate(near), return_counts=True)
        good = (v > u) & (group[v] != group[u]) & (shared >= np.minimum(matches[u], matches[v]))
        good &= (100 * np.minimum(n[u], n[v]) >= percent * np.maximum(n[u], n[v])) & (whole[u] | (part[u] != part[v]))
        v = v[good]
        if not len(v):
            continue
        mine = shingle[own[u] : own[u + 1]]
        marked[mine] = True
        size = n[v]
        flat = np.repeat(own[v] - np.cumsum(size) + size, size) + np.arange(size.sum())
        both = np.add.reduceat(marked[shingle[flat]].astype(np.int64), np.cumsum(size) - size)
        marked[mine] = False
        linked = v[100 * both >= percent * (n[u] + size - both)]
        if len(linked):
            merged = np.unique(group[np.r_[u, linked]])
            group[np.isin(group, merged)] = merged[0]
    far = group != np.arange(len(doc))
    return pa.table([pa.array(doc[far]), pa.array(doc[group[far]])], names=["high", "low"])


def link_near(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two documents are linked if their sets share at least ``percent`` in a
    hundred of the shingles that either has. Words are what stands between
    white space, compared without the case of A-Z.
    """
    dealt, count = deal(docs.select(key, text), key, text)
    texts = dealt.groupBy("_grp")

    def send(table: pa.Table) -> pa.Table:
        found = Shingles(table, text, size)
        to = (found.known % np.uint64(count)).astype(np.int32)
        return messages(to, table.column("_grp")[0].as_py(), 0, _short(found.known, count), found.docs.astype(np.uint32))

    counts = ask(texts.applyInArrow(send, MESSAGE), _count)
    sign = lambda table, replies: _signatures(table, replies, key, text, count, size, percent)
    signed = texts.cogroup(counts.groupBy("grp")).applyInArrow(sign, _SIGNATURE).checkpoint()

    sets = signed.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("kept"))
    carried = signed.where(F.size("prefix") >= F.col("matches")).join(sets.withColumnRenamed("kept", "doc_id"), ["set_a", "set_b", "doc_id"], "left_semi")
    tokens = carried.select("doc_id", F.explode("prefix").alias("token"))
    least = tokens.groupBy("token").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("most")).where("low < most")
    clusters = connect(tokens.join(least, "token").select(F.col("doc_id").alias("high"), "low"))
    clusters = clusters.unionAll(clusters.select(F.col("component").alias("node"), "component").distinct())
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = clusters.join(blocks, "component").select(F.col("node").alias("doc_id"), "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("part"))
    pair = F.struct(F.least("part", "other"), F.greatest("part", "other"))
    bins = F.lit(4 * count)
    cell = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), bins)).otherwise(F.xxhash64("component", pair))
    blocked = (
        carried.join(placed, "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "n_shingles", "matches", "prefix", "shingles", "part", (F.col("part") == F.col("other")).alias("whole"), cell.alias("cell"))
    )
    links = blocked.groupBy("cell").applyInArrow(lambda table: _search(table.drop_columns(["cell"]), percent), _LINK)
    found = connect(links)
    out = signed.join(sets, ["set_a", "set_b"]).join(found.withColumnRenamed("node", "kept"), "kept", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "kept"))
    known = lambda c: F.when(c != NO_ID, c)
    return out.select(known(F.col("doc_id")).alias("doc_id"), "n_shingles", known(component).alias("component_id"))
