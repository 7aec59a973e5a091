"""Documents to shards through a weighted tree of regions, racks and shards."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.llm.grouping import hash_bucket, saved, with_positions


class Place(NamedTuple):
    """A shard with its rack, its region and its share of the rows."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(regions: int = 2, racks: int = 2, shards: int = 2) -> list[Place]:
    """Equal shards, numbered from 0 through all racks of all regions."""
    return [Place(i // (racks * shards), i // shards, i) for i in range(regions * racks * shards)]


def with_new_shard(tree: list[Place], weight: float = 1.0) -> list[Place]:
    """The tree with one more shard, in a region and rack of its own.

    No old subtree changes its weight, so rows move into the new shard only.
    """
    return [*tree, Place(*(1 + max(place[i] for place in tree) for i in range(3)), weight)]


def _draw(key, level: str, nodes) -> F.Column:
    """The winner of a weighted draw: the node with the largest ln(u) / weight, u being its hash with the key as a number in (0, 1)."""

    def score(node):
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), node["id"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.log(unit) / node["weight"]).alias("score"), node["id"].alias("id"))

    return F.array_max(F.transform(nodes, score))["id"]


def shard_of(key, tree: list[Place]) -> F.Column:
    """The shard of a key: a draw among the regions, then among the region's racks, then among the rack's shards.

    A node weighs as much as its shards together.  If weights change, rows move only
    into or out of the subtrees that changed.  A null key counts as one more key.
    """

    def nodes(parent: int | None, child: int, among: int | None) -> F.Column:
        weights: dict[int, float] = {}
        for place in tree:
            if parent is None or place[parent] == among:
                weights[place[child]] = weights.get(place[child], 0.0) + place.weight
        return F.array(*[F.struct(F.lit(i).alias("id"), F.lit(float(w)).alias("weight")) for i, w in sorted(weights.items())])

    def children(parent: int, child: int) -> F.Column:
        return F.create_map(*[x for i in sorted({place[parent] for place in tree}) for x in (F.lit(i), nodes(parent, child, i))])

    region = _draw(key, "region", nodes(None, 0, None))
    rack = _draw(key, "rack", F.element_at(children(0, 1), region))
    return _draw(key, "shard", F.element_at(children(1, 2), rack))


def shard_documents(docs: DataFrame, tree: list[Place] | None = None) -> DataFrame:
    """Assign each document a shard by its doc_id, and a slot within the shard.

    One row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32`` (0 for a null text), ``shard``, ``slot`` (0, 1, ... without gaps)
    and ``grown_shard``, the shard once one more is added.  Documents without a doc_id
    go to one and the same shard.
    """
    tree = tree or even_tree()
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = saved(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            shard_of(F.col("doc_id"), tree).alias("shard"),
            shard_of(F.col("doc_id"), with_new_shard(tree)).alias("grown_shard"),
        )
    )
    bucketed = rows.withColumn("_bucket", hash_bucket(rows.count(), "doc_id", "text_crc32"))
    return with_positions(bucketed, ["shard"], ["_bucket"], ["doc_id", "text_crc32", "size"], "slot").drop("_bucket")


def write_shards(docs: DataFrame, path: str, tree: list[Place] | None = None) -> None:
    """Write whole documents as one folder per shard, each in as many files as the input's tasks give it."""
    docs.withColumn("shard", shard_of(F.col("doc_id"), tree or even_tree())).write.partitionBy("shard").parquet(path)
