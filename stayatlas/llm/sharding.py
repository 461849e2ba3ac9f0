"""Document sharding using hierarchical weighted rendezvous hashing.

A key is routed from the root through a region and a rack to a shard. At each level, every child
derives an exponential draw from the hash of the key and child, with its subtree weight as the
rate, and the smallest draw is selected (CRUSH straw buckets, Weil et al., 2006). Draws are
independent of siblings, so a weight change moves keys only into or out of the affected subtrees.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayatlas.llm.staging import stage, write_table
from stayatlas.operators.ordered import add_row_index

_LEVELS = ("region", "rack", "number")
_NODES_SCHEMA_TEMPLATE = "array<struct<name: string, weight: double, below: {}>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the placement tree, which receives keys in proportion to its weight."""

    number: int
    region: int | str
    rack: int | str
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, filling racks and regions in order.

    Adding a shard moves keys only into its region. If the region is new, they move only to that shard.
    """
    return [
        Shard(n, n // (shards_per_rack * racks_per_region), n // shards_per_rack)
        for n in range(num_shards)
    ]


def shard_of(key: Column | str, shards: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. Null keys are assigned like any other value."""
    active_shards = [shard for shard in shards if shard.weight > 0]
    if not active_shards or len({shard.number for shard in shards}) < len(shards):
        raise ValueError(
            "Shards need distinct numbers, and one at least a positive weight."
        )
    schema = "int"
    for _ in _LEVELS:
        schema = _NODES_SCHEMA_TEMPLATE.format(schema)

    def score_node(node: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key, node["name"]), 11) + 1
        ) / 2.0**53
        return F.struct(
            (-F.log(uniform) / node["weight"]).alias("wait"), node.alias("node")
        )

    subtree = F.from_json(
        F.lit(json.dumps(_build_subtree(active_shards, _LEVELS, ""))), schema
    )
    for _ in _LEVELS:
        subtree = F.array_min(F.transform(subtree, score_node))["node"]["below"]
    return subtree


def _build_subtree(
    shards: list[Shard], levels: Sequence[str], path: str
) -> list[dict] | int:
    if not levels:
        return shards[0].number
    children = defaultdict(list)
    for shard in shards:
        children[f"{path}/{getattr(shard, levels[0])}"].append(shard)
    return [
        {
            "name": name,
            "weight": sum(shard.weight for shard in child_shards),
            "below": _build_subtree(child_shards, levels[1:], name),
        }
        for name, child_shards in children.items()
    ]


def assign_shards(docs: DataFrame, shards: Sequence[Shard]) -> DataFrame:
    """Add ``shard``, based on ``doc_id``, and ``slot``, a consecutive zero-based index per shard.

    Slots are ordered by id, nulls first; rows with the same id get adjacent slots in one shard.
    Each shard is indexed in parallel across tasks. All columns are shuffled, so pass only those
    you need.
    """
    sharded_docs = stage(
        docs.drop("slot").withColumn("shard", shard_of("doc_id", shards))
    )
    return add_row_index(sharded_docs, ["shard"], ["doc_id"], "slot")


def write_shards(docs: DataFrame, shards: Sequence[Shard], output_dir: str) -> None:
    """Write whole documents to ``output_dir/shard=N``, splitting large shards across files."""
    sharded_docs = docs.withColumn("shard", shard_of("doc_id", shards))
    write_table(sharded_docs.hint("rebalance", "shard"), output_dir, "shard")
