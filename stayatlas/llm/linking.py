"""Spark implementation of a similarity self-join using locality-sensitive hashing (LSH) bands.

Two items are a candidate pair if their sketches match on a whole band, and are compared only in
the first matching band. Pairs are never materialised as rows:

1. Deduplicate identical rows into one item with a copy count.
2. Bucket items by band and band value, keeping only items that share a bucket.
3. Compare each item of a dense bucket once, against a centre. Items within half the distance
   threshold form a clique: by the triangle inequality all of them are linked, so their pairs are
   counted without being compared.
4. Split each bucket into blocks of bounded size. Every pair of blocks is a tile, unless both lie in
   the bucket's largest clique, so the remaining work is distributed over many tasks.
5. Screen each tile's pairs on sketches. Only items with a surviving pair are joined to payloads.
6. Verify those pairs on payloads, and emit link counts and a spanning forest.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayatlas.llm.arrays import (
    expand_runs,
    counts_to_offsets,
    run_offsets,
    unpack,
    rebatch_by_key,
)
from stayatlas.llm.staging import Batches, map_batches, stage
from stayatlas.operators.graph import connected_components, label_components
from stayatlas.operators.groups import salt, top_k
from stayatlas.operators.joins import skew_join

BLOCK_ITEMS = 384
# Safety margin on the distance to the centre, so that rounding error cannot create a false link.
ROUNDING_MARGIN = 1e-9
_BLOCK_BYTES = 2 << 20
# Loads are integers so that a retried task computes the same number of blocks.
_BLOCK_LOAD = 1 << 20
_PAIRS_PER_BATCH = 50_000
_NUM_ANCHORS = 5
_TILE_ASSIGNMENT_SCHEMA = "tile long, band int, side int, clique long, item long"


class Matcher(Protocol):
    """Similarity test for items. A sketch has ``bands`` bands of ``band_bytes`` (1 to 8) bytes."""

    bands: int
    band_bytes: int

    def screen(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the row pairs of a sketch byte matrix that may be similar."""

    def verify(self, payloads: pa.Array) -> np.ndarray:
        """Return the exact pairwise match matrix for the payloads."""

    def central(self, anchors: pa.Array, payloads: pa.Array) -> np.ndarray:
        """Return a mask of payloads close enough to the anchors' centre to be pairwise similar."""


def cluster_similar_rows(
    sketched: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return each row's ``id``, ``n_links`` and ``class_id`` (the minimum id in its component).

    ``sketched`` has ``id``, ``version``, ``content``, ``sketch`` and the payload's ``bytes``. Rows
    with equal content are linked without comparison, and a row with null content or id has no
    links. ``payloads`` has the ``payload`` for each ``id`` and ``version``.
    """
    rows = stage(
        sketched.withColumn(
            "content", F.when(F.col("id").isNotNull(), F.col("content"))
        )
    )
    representative = F.min(F.struct("id", "version", "sketch", "bytes")).alias("first")
    item_id = F.monotonically_increasing_id().alias("item")
    copies = F.count("*").alias("copies")
    items = rows.dropna(subset="content").groupBy("content").agg(representative, copies)
    items = stage(items.select(item_id, "content", "copies", "first.*"))

    collisions = _find_bucket_collisions(items, matcher, block_items)
    item_payloads = _fetch_payloads(
        items.join(collisions, "item", "left_semi"), payloads
    )
    cliques = _find_cliques(
        _explode_assignments(collisions).where(F.col("size") > block_items // 2),
        item_payloads,
        matcher,
    )
    entries = _explode_assignments(
        collisions.join(cliques.drop("links"), "item", "left")
    )
    screen = partial(_screen_candidates, matcher=matcher)
    verify = partial(_verify_candidates, matcher=matcher)
    candidates = stage(
        map_batches(
            _partition_by_tile(_assign_tiles(entries, item_payloads)),
            screen,
            _TILE_ASSIGNMENT_SCHEMA,
        )
    )
    candidate_payloads = _join_payloads(candidates, item_payloads)
    forest = stage(
        map_batches(
            _partition_by_tile(candidate_payloads),
            verify,
            "source long, target long, links long",
        )
    )
    forest = forest.union(cliques.select("item", "clique", "links"))

    degrees = forest.groupBy(F.col("source").alias("item")).agg(
        F.sum("links").alias("links")
    )
    components = connected_components(forest).withColumnRenamed("node", "item")
    linked = items.join(degrees, "item", "left").join(components, "item", "left")
    linked = linked.where("copies > 1 OR links > 0").selectExpr(
        "content",
        "id",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component, item) AS component",
    )
    linked = stage(linked)
    class_ids = linked.groupBy("component").agg(F.min("id").alias("class_id"))
    classes = skew_join(linked.drop("id"), class_ids, "component")
    return skew_join(
        rows.select("id", "content"), classes, "content", "left"
    ).selectExpr(
        "id", "coalesce(n_links, 0) AS n_links", "coalesce(class_id, id) AS class_id"
    )


def _find_bucket_collisions(
    items: DataFrame, matcher: Matcher, block_items: int
) -> DataFrame:
    """Return items that share buckets, with each bucket's band and size and the item's load."""
    width = matcher.band_bytes
    load = F.least(
        F.greatest(F.lit(1 / block_items), F.col("bytes") / _BLOCK_BYTES), F.lit(1)
    )
    bucket = F.xxhash64("band", F.substring("sketch", F.col("band") * width + 1, width))
    entries = items.withColumn(
        "band", F.explode(F.lit(list(range(matcher.bands))))
    ).select(
        "item", "band", bucket.alias("bucket"), F.ceil(load * _BLOCK_LOAD).alias("load")
    )
    shared_buckets = (
        entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    entries = skew_join(entries, shared_buckets.hint("merge"), "bucket")
    return stage(_group_by_item(entries, "band", "bucket", "size", "load"))


def _fetch_payloads(items: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join the given items to their payloads. Later steps read and shuffle only these payloads."""
    joined = items.join(payloads, ["id", "version"]).dropDuplicates(["id", "version"])
    # Force a sort-merge join: near-duplicates compress so well that Spark would otherwise
    # broadcast a table that is far too large.
    return stage(joined.select("item", "copies", "sketch", "payload")).hint("merge")


def _find_cliques(
    dense_entries: DataFrame, item_payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Find the clique of items near the centre of each dense group.

    Returns ``item``, ``clique`` (the clique's minimum item) and ``links`` within the clique. A
    group's most representative items are its anchors. They are replicated to each of its blocks,
    so that all blocks compare against the same centre.
    """
    if dense_entries.isEmpty():
        return dense_entries.selectExpr(
            "item", "item AS clique", "size AS links"
        ).limit(0)
    members = _assign_dense_groups(dense_entries)
    groups = members.groupBy("crowd").agg(_blocks(F.sum("load")).alias("blocks"))
    anchors = top_k(members, ["crowd"], [F.desc("company")], "item", _NUM_ANCHORS).join(
        groups, "crowd"
    )
    anchors = anchors.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    members = skew_join(members, groups, "crowd")
    members = members.withColumn("block", salt(F.col("item"), F.col("blocks")))
    exprs = ["item", "crowd", "xxhash64(crowd, bigint(block)) AS tile"]
    assignments = anchors.selectExpr(*exprs, "0 AS side").union(
        members.selectExpr(*exprs, "1 AS side")
    )
    tiles = _partition_by_tile(_join_payloads(assignments, item_payloads))
    find_central = partial(_find_central_items, matcher=matcher)
    central = stage(
        map_batches(tiles, find_central, "crowd long, item long, copies long")
    )
    totals = central.groupBy("crowd").agg(
        F.min("item").alias("clique"), F.sum("copies").alias("n")
    )
    central = skew_join(central, totals, "crowd")
    return stage(central.selectExpr("item", "clique", "n - copies AS links"))


def _assign_dense_groups(dense_entries: DataFrame) -> DataFrame:
    """Assign each item to the group (``crowd``) of its largest bucket's representative.

    The representative is the item with the highest sum of bucket sizes (``company``). One item
    therefore represents most buckets of a set of near-duplicates, which keeps them in one group.
    """
    members = dense_entries.groupBy("item", "load").agg(
        F.sum("size").alias("company"),
        F.collect_list("bucket").alias("buckets"),
        F.max(F.struct("size", "bucket"))["bucket"].alias("bucket"),
    )
    group_id = F.max(F.struct("company", "item"))["item"].alias("crowd")
    groups = (
        members.withColumn("bucket", F.explode("buckets"))
        .groupBy("bucket")
        .agg(group_id)
    )
    return stage(
        skew_join(members, groups, "bucket").select("item", "load", "company", "crowd")
    )


def _assign_tiles(entries: DataFrame, item_payloads: DataFrame) -> DataFrame:
    """Return one row per item and assigned tile, including the item's sketch.

    A bucket's largest clique is its core. Core blocks are numbered after the outer blocks and are
    paired only with those. ``side`` is 0 when a block is paired with itself, and otherwise
    distinguishes the tile's two blocks.
    """
    loads = entries.groupBy("bucket", "clique").agg(F.sum("load").alias("load"))
    core = F.max(F.when(F.col("clique").isNotNull(), F.struct("load", "clique")))
    core_load = F.coalesce(core["load"], F.lit(0))
    buckets = loads.groupBy("bucket").agg(
        core["clique"].alias("core"),
        _blocks(core_load).alias("inner"),
        _blocks(F.sum("load") - core_load).alias("outer"),
    )
    item, inner, outer, block, other_block = map(
        F.col, ("item", "inner", "outer", "own", "other")
    )
    in_core = F.col("clique") == F.col("core")
    assignments = skew_join(
        entries, buckets.where(outer > 0).hint("merge"), "bucket"
    ).withColumns(
        {
            "own": F.when(in_core, outer + salt(item, inner)).otherwise(
                salt(item, outer)
            ),
            "meets": F.when(in_core, outer).otherwise(outer + inner),
        }
    )
    return (
        _group_by_item(assignments, "band", "bucket", "clique", "own", "meets")
        .join(item_payloads, "item")
        .select("item", "sketch", F.inline("seats"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)))
        .select(
            F.xxhash64(
                "bucket", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            "band",
            F.signum(block - other_block).cast("int").alias("side"),
            F.coalesce("clique", "item").alias("clique"),
            "item",
            "sketch",
        )
    )


def _blocks(load: Column) -> Column:
    return F.ceil(load / _BLOCK_LOAD)


def _join_payloads(assignments: DataFrame, item_payloads: DataFrame) -> DataFrame:
    return _explode_assignments(
        _group_by_item(assignments, *assignments.drop("item").columns).join(
            item_payloads, "item"
        )
    )


def _group_by_item(df: DataFrame, *columns: str) -> DataFrame:
    """Collect assignments into one row per item, so that wide columns are joined only once."""
    return df.groupBy("item").agg(F.collect_list(F.struct(*columns)).alias("seats"))


def _explode_assignments(grouped: DataFrame) -> DataFrame:
    return grouped.select("*", F.inline("seats")).drop("seats")


def _partition_by_tile(assignments: DataFrame) -> DataFrame:
    # Tiles are far more expensive than their size suggests, so partitions must not be coalesced.
    num_partitions = int(
        assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return assignments.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile", "side"
    )


def _generate_candidate_pairs(
    batch: pa.RecordBatch, matcher: Matcher
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield screened row pairs whose first matching band is their tile's, in chunks of tiles."""
    tile, band, side, clique = (
        batch[n].to_numpy() for n in ("tile", "band", "side", "clique")
    )
    sketches = unpack(batch["sketch"])[0].reshape(len(batch), -1)
    keys = np.zeros((len(batch), matcher.bands, 8), np.uint8)
    keys[..., : matcher.band_bytes] = sketches.reshape(len(batch), matcher.bands, -1)
    keys = keys.view(np.uint64)[..., 0]
    tile_offsets = run_offsets(tile)
    side_offsets = run_offsets(tile, side)
    side_end = np.repeat(side_offsets[1:], np.diff(side_offsets))
    right_start = np.where(side == 0, np.arange(len(batch)) + 1, side_end)
    pair_counts = np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - right_start
    chunk_offsets = tile_offsets[
        run_offsets(
            counts_to_offsets(pair_counts)[tile_offsets[:-1]] // _PAIRS_PER_BATCH
        )
    ]
    for start, end in pairwise(chunk_offsets):
        left, position = expand_runs(pair_counts[start:end])
        left += start
        right = right_start[left] + position
        cross_clique = clique[left] != clique[right]
        left = left[cross_clique]
        right = right[cross_clique]
        is_first_match = (keys.take(left, 0) == keys.take(right, 0)).argmax(
            axis=1
        ) == band[left]
        left = left[is_first_match]
        right = right[is_first_match]
        passed = matcher.screen(sketches, left, right)
        yield left[passed], right[passed]


def _find_central_items(batches: Batches, matcher: Matcher) -> Batches:
    for batch in rebatch_by_key(batches, "tile"):
        side = batch["side"].to_numpy()
        for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
            anchors_end = start + np.searchsorted(side[start:end], 1)
            if len(members := batch[anchors_end:end]):
                central = matcher.central(
                    batch["payload"][start:anchors_end], members["payload"]
                )
                yield members.select(["crowd", "item", "copies"]).filter(central)


def _screen_candidates(batches: Batches, matcher: Matcher) -> Batches:
    for batch in rebatch_by_key(batches, "tile"):
        is_candidate = np.zeros(len(batch), bool)
        for left, right in _generate_candidate_pairs(batch, matcher):
            is_candidate[left] = is_candidate[right] = True
        yield batch.drop_columns("sketch").filter(is_candidate)


def _verify_candidates(batches: Batches, matcher: Matcher) -> Batches:
    for batch in rebatch_by_key(batches, "tile"):
        tile, item, copies = (
            batch[name].to_numpy() for name in ("tile", "item", "copies")
        )
        for left, right in _generate_candidate_pairs(batch, matcher):
            is_similar = np.zeros(len(left), bool)
            for start, end in pairwise(run_offsets(tile[left])):
                low = left[start]
                high = right[start:end].max() + 1
                matrix = matcher.verify(batch["payload"][low:high])
                is_similar[start:end] = matrix[
                    left[start:end] - low, right[start:end] - low
                ]
            left, right = left[is_similar], right[is_similar]
            sources = np.append(left, right)
            targets = np.append(right, left)
            links = np.bincount(sources, copies[targets], len(batch)).astype(np.int64)
            roots = item[label_components(len(batch), left, right)]
            forest = pa.record_batch({"source": item, "target": roots, "links": links})
            yield forest.filter(links > 0)
