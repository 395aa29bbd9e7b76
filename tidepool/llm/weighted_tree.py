"""Sharding by a hierarchical weighted hash tree.

A document descends region, rack and shard.  At each level every child draws an exponential
variate from a hash of (key, child name), divided by the child's weight, and the smallest draw
wins: a child gets its weight's share of the keys, and a changed weight moves keys only into or
out of the subtree that changed.  A cluster grows by opening a region, so the keys that move
all go to the new shards.  Everything is a column expression; no lookup table is joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A region, rack or shard.  ``name`` seeds its draws and must be unique among its
    siblings' subtrees; a leaf carries the shard number."""

    name: str
    weight: float
    children: tuple[Node, ...] = ()
    shard: int | None = None


def branch(name: str, children: Sequence[Node]) -> Node:
    """An inner node that weighs as much as its children together."""
    return Node(name, sum(c.weight for c in children), tuple(children))


def shard_tree(shards: int, founded: int = 40, racks_per_region: int = 2,
               shards_per_rack: int = 4) -> Node:
    """The tree of a cluster with ``shards`` equal shards.

    The first ``founded`` shards fill regions of full racks; every later shard opens a region
    of its own, so one more shard takes keys only into itself.
    """
    regions, per_region = [], racks_per_region * shards_per_rack
    for first in range(0, min(shards, founded), per_region):
        racks = []
        for rack in range(first, min(first + per_region, shards, founded), shards_per_rack):
            leaves = [Node(f"shard-{s}", 1.0, shard=s)
                      for s in range(rack, min(rack + shards_per_rack, first + per_region,
                                               shards, founded))]
            racks.append(branch(f"rack-{rack}", leaves))
        regions.append(branch(f"region-{first}", racks))
    for s in range(founded, shards):
        regions.append(branch(f"region-{s}", [branch(f"rack-{s}", [Node(f"shard-{s}", 1.0,
                                                                       shard=s)])]))
    return branch("cluster", regions)


def _draw(key: Column, children: Column) -> Column:
    """Index of the winning child: the smallest exponential draw over its weight."""
    def cost(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11)
        return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / child["weight"]

    draws = F.transform(children, lambda c: F.struct(cost(c).alias("cost"), c["at"].alias("at")))
    return F.array_min(draws)["at"]


def with_shard(df: DataFrame, key: str, tree: Node, out: str = "shard") -> DataFrame:
    """Add the shard of each row's ``key``.  Null keys share one shard; equal keys always do.

    All leaves must lie at the same depth.
    """
    at, nodes = F.lit(0), [tree]
    while nodes[0].children:
        index, families = 0, []
        for node in nodes:
            families.append(F.array(*[
                F.struct(F.lit(c.name).alias("name"), F.lit(float(c.weight)).alias("weight"),
                         F.lit(index + i).alias("at")) for i, c in enumerate(node.children)]))
            index += len(node.children)
        at = _draw(F.col(key), F.get(F.array(*families), at))
        nodes = [c for node in nodes for c in node.children]
    return df.withColumn(out, F.get(F.array(*[F.lit(n.shard) for n in nodes]), at))


def with_slot(df: DataFrame, shard: str, key: str, out: str = "slot",
              buckets: int = 256) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is numbered bucket by bucket (a hash of the key), each starting after the rows of
    the buckets before it, so no task sorts a whole shard.
    """
    bucket = "_bucket"
    rows = df.withColumn(bucket, F.pmod(F.xxhash64(F.col(key), F.lit(bucket)), F.lit(buckets)))
    before = Window.partitionBy(shard).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(shard, bucket).agg(F.count(F.lit(1)).alias("_n"))
              .select(F.col(shard).alias("_shard"), F.col(bucket).alias("_b"),
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    local = F.row_number().over(Window.partitionBy(shard, bucket).orderBy(key)) - 1
    return (rows.withColumn("_local", local)
            .join(starts, (F.col(shard) == F.col("_shard")) & (F.col(bucket) == F.col("_b")))
            .withColumn(out, (F.col("_start") + F.col("_local")).cast("long"))
            .drop(bucket, "_local", "_shard", "_b", "_start"))


def place_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Place every document in one of ``shards`` shards by its ``doc_id``.

    Returns doc_id, size (UTF-8 bytes of the text plus a 16-byte header; a null text has
    none), text_crc32 (null for a null text), law, shard, slot and grown_shard, the shard in a
    cluster with one more.  An empty table gives an empty result; repeated rows share a shard
    and get slots of their own.
    """
    text = F.col("text").cast("binary")
    rows = docs.select(
        F.col("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = with_slot(with_shard(rows, "doc_id", shard_tree(shards)), "shard", "doc_id")
    return with_shard(placed, "doc_id", shard_tree(shards + 1), "grown_shard")
