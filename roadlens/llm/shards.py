"""Spread rows over storage shards that stand in racks and regions, by key alone.

A row descends a tree of regions, racks and shards. At each level every node
draws a number from a hash of the row's key and the node's own name, scaled by
its weight, and the highest draw wins; so each node gets rows in proportion to
its weight, and nobody has to look anything up. If the weight of a node
changes, only rows inside the subtrees whose weights changed, or on their way
into them, move. A shard that is added in a region of its own (``grow``)
therefore takes rows only into itself. One that is added to an old rack also
shifts some rows between the shards of its region.

Defined cases: rows with equal keys share a shard, and so do all rows without a
key. Nodes of weight 0 get no rows. Rows are kept as they are, repeated ones
too, and result columns replace columns of the same name.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SHARD = "struct<name: int, weight: double>"
_RACK = f"struct<name: string, weight: double, below: array<{_SHARD}>>"
_TREE = f"array<struct<name: string, weight: double, below: array<{_RACK}>>>"


def _node(name: str | int, below: list[dict]) -> dict:
    return {"name": name, "weight": sum(n["weight"] for n in below), "below": below}


def regular_tree(shards: int, per_rack: int = 5, racks: int = 4) -> list[dict]:
    """Shards of equal weight, numbered from 0, in full racks and regions; the last ones may be smaller."""
    leaves = [{"name": k, "weight": 1.0} for k in range(shards)]
    stands = [_node(f"rack {k // per_rack}", leaves[k : k + per_rack]) for k in range(0, shards, per_rack)]
    return [_node(f"region {k // racks}", stands[k : k + racks]) for k in range(0, len(stands), racks)]


def grow(tree: list[dict], shard: int, weight: float = 1.0) -> list[dict]:
    """The tree with one more shard, in a rack and a region of its own."""
    return [*tree, _node(f"region of {shard}", [_node(f"rack of {shard}", [{"name": shard, "weight": weight}])])]


def shard_of(key: Column, tree: list[dict]) -> Column:
    """The shard of a row, found level by level."""

    def descend(nodes: Column) -> Column:
        def draw(node: Column) -> Column:
            share = (F.shiftrightunsigned(F.xxhash64(key, node["name"]), 11) + 0.5) / float(1 << 53)  # between 0 and 1
            return F.struct((F.ln(share) / node["weight"]).alias("draw"), node.alias("node"))

        return F.array_max(F.transform(F.filter(nodes, lambda n: n["weight"] > 0), draw))["node"]

    region = descend(F.from_json(F.lit(json.dumps(tree)), _TREE))
    return descend(descend(region["below"])["below"])["name"]


def number_within(rows: DataFrame, group: str, name: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, in no particular order.

    No group is ever brought to one place: rows are numbered where they lie,
    and start from the count of the group's rows in the parts before. They are
    checkpointed first, so that a repeated task cannot number them differently.
    """
    part, place, first, before, n = (f"_{c}_{len(rows.columns)}" for c in ("part", "place", "first", "before", "n"))
    lying = rows.sortWithinPartitions(group).withColumn(place, F.monotonically_increasing_id()).checkpoint()
    lying = lying.withColumn(part, F.shiftright(place, 33))
    counts = lying.groupBy(group, part).agg(F.min(place).alias(first), F.count(F.lit(1)).alias(n))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, part, (F.coalesce(F.sum(n).over(earlier), F.lit(0)) - F.col(first)).alias(before))
    return lying.join(starts, [group, part]).withColumn(name, F.col(place) + F.col(before)).select(*dict.fromkeys([*rows.columns, name]))


def assign(docs: DataFrame, tree: list[dict], key: str = "doc_id") -> DataFrame:
    """Add the ``shard`` of each row and its ``slot`` there."""
    return number_within(docs.withColumn("shard", shard_of(F.col(key), tree)), "shard")
