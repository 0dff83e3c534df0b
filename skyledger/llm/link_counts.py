"""Count the links within connected components of similar sets without materializing a row per link.

Each component is partitioned into blocks of bounded size; most fit in a single block. A *tile* compares two
blocks, or a block with itself, by matrix multiplication and returns one sum per node. Every pair belongs to exactly
one tile. A node is replicated only to tiles whose other block shares a signature with it, so replication for a
long chain is bounded by its number of candidate pairs.

In a dense cluster of near-duplicates, every pair is a candidate. Clusters larger than one block are therefore
counted using the slack of their sets (see ``crowds``), and tiles receive only the small set differences for the
pairs that remain unresolved. Each such pair includes a *far* set (one with negative slack), so comparisons scale
with the number of far equivalence classes times the total number of equivalence classes in the cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_parent_indices
from skyledger.llm.crowds import (
    diff_against_cores,
    find_cores,
    group_equivalent_nodes,
    count_member_partners,
    compute_slack,
)
from skyledger.operators.joins import join_lookup, union_by_name
from skyledger.runtime import materialize, estimate_partitions

BLOCK_NODES = 512
BLOCK_TOKENS = 1 << 19
TOKENS_PER_TASK = 1 << 22
COLUMNS_AT_ONCE = 2048


def count_partners(
    sets: DataFrame, postings: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return each ``node`` with ``partners``, the sum of ``copies`` over all other nodes linked to it.

    ``sets`` holds each node's ``component``, ``copies``, ``size`` and shared ``tokens``. Linked nodes must
    share a ``signature`` in ``postings``.
    """
    large_components = materialize(
        sets.groupBy("component")
        .agg(_count_blocks(F.lit(True)).alias("blocks"))
        .filter("blocks > 1")
    )
    sets_with_slack = sets.withColumn(
        "slack", compute_slack(F.col("size"), F.col("size"), threshold_pct)
    )
    if large_components.isEmpty():
        return _count_in_tiles(sets_with_slack, postings, threshold_pct)

    cores = materialize(
        find_cores(join_lookup(sets, large_components, ["component"], "left_semi"))
    )
    partners = _count_in_tiles(
        join_lookup(sets_with_slack, cores, ["component"], "left_anti"),
        postings,
        threshold_pct,
    )
    if cores.isEmpty():
        return partners

    members = materialize(diff_against_cores(sets, cores, threshold_pct))
    equivalence_classes = materialize(group_equivalent_nodes(members))
    prefixes = equivalence_classes.select(
        "node", F.explode("prefix").alias("signature")
    )
    tile_counts = _count_in_tiles(
        equivalence_classes.filter(F.size("prefix") > 0), prefixes, threshold_pct
    )
    return union_by_name(
        [
            partners,
            count_member_partners(
                members, equivalence_classes, tile_counts, threshold_pct
            ),
        ]
    )


def _count_blocks(condition: Column) -> Column:
    """Return an aggregate for the number of blocks needed to hold a group's nodes that match ``condition``."""
    n_tokens = F.sum(F.when(condition, F.size("tokens")))
    return F.ceil(
        F.greatest(F.count_if(condition) / BLOCK_NODES, n_tokens / BLOCK_TOKENS)
    )


def _count_in_tiles(
    sets: DataFrame, postings: DataFrame, threshold_pct: int
) -> DataFrame:
    """Count the ``partners`` of each ``node`` by shared ``tokens``, excluding links implied by ``slack`` alone.

    When a component spans multiple blocks, nodes with non-negative slack go into separate blocks with negative IDs.
    """
    is_far = F.col("slack") < 0
    node_hash = F.xxhash64("node")
    conditions = {"blocks": F.lit(True), "far_blocks": is_far, "near_blocks": ~is_far}
    block_counts = sets.groupBy("component").agg(
        *(
            _count_blocks(condition).alias(name)
            for name, condition in conditions.items()
        )
    )
    block = F.when(F.col("blocks") == 1, 0).when(
        is_far, F.pmod(node_hash, "far_blocks")
    )
    block = block.otherwise(-1 - F.pmod(node_hash, "near_blocks")).alias("block")
    nodes = join_lookup(
        sets.select("node", "component", "slack", F.size("tokens").alias("size")),
        block_counts,
        ["component"],
    )
    nodes = materialize(nodes.select("node", "component", "size", "blocks", block))
    assignments = materialize(_visits(nodes, postings))

    tile_keys = ["component", "first", "second"]
    n_partitions = estimate_partitions(
        sets.sparkSession,
        assignments.agg(F.sum("size")).first()[0] or 0,
        TOKENS_PER_TASK,
    )
    tile_rows = join_lookup(
        assignments, sets.select("node", "copies", "slack", "tokens"), ["node"]
    ).repartition(n_partitions, *tile_keys)
    partial_counts = tile_rows.groupBy(*tile_keys).applyInArrow(
        lambda nodes: _count_tile(nodes, threshold_pct), "node long, partners long"
    )
    return partial_counts.groupBy("node").agg(F.sum("partners").alias("partners"))


def _visits(nodes: DataFrame, postings: DataFrame) -> DataFrame:
    """Assign each node to every tile (block pair ``first``, ``second``) in which it may have a link."""
    bucket_keys = ["component", "signature"]
    is_far = F.col("block") >= 0
    block_postings = join_lookup(
        postings.select("signature", "node"),
        nodes.filter(F.col("blocks") > 1),
        ["node"],
    )
    bucket_blocks = block_postings.groupBy(*bucket_keys).agg(
        F.sort_array(F.collect_set(F.when(is_far, F.col("block")))).alias("far"),
        F.sort_array(F.collect_set(F.when(~is_far, F.col("block")))).alias("near"),
    )
    candidate_blocks = F.when(is_far, F.concat("far", "near")).otherwise(F.col("far"))
    other_blocks = F.array_distinct(F.flatten(F.collect_set(candidate_blocks))).alias(
        "others"
    )
    multi_block_nodes = (
        join_lookup(block_postings, bucket_blocks, bucket_keys)
        .groupBy(*nodes.columns)
        .agg(other_blocks)
    )
    single_block_nodes = nodes.filter(F.col("blocks") == 1).withColumn(
        "others", F.array("block")
    )
    assignments = union_by_name([multi_block_nodes, single_block_nodes]).withColumn(
        "other", F.explode("others")
    )
    tile_columns = F.least("block", "other").alias("first"), F.greatest(
        "block", "other"
    ).alias("second")
    return assignments.select("node", "size", "block", "component", *tile_columns)


def _count_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    slack, copies, block = (
        tile[name].to_numpy().astype(np.int64) for name in ("slack", "copies", "block")
    )
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("first", "second")
    )
    overlap = _count_common_tokens(tile["tokens"].combine_chunks(), left, right)
    slack_deficit = -(slack[left, None] + slack[right])
    links = (
        (slack_deficit > 0)
        & (overlap * (2 * (100 + threshold_pct)) >= slack_deficit)
        & (left[:, None] != right)
    )
    partners = np.zeros(len(tile), np.int64)
    partners[left], partners[right] = links @ copies[right], copies[left] @ links
    return pa.table({"node": tile["node"], "partners": partners})


def _count_common_tokens(
    tokens: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a matrix of shared token counts for every pair of a ``left`` row and a ``right`` row."""
    values = tokens.flatten().to_numpy()
    order = np.argsort(values)
    values = values[order]
    row = lengths_to_parent_indices(tokens.value_lengths().to_numpy())[order]
    column = np.concatenate([[0], np.cumsum(values[1:] != values[:-1])])

    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, column[-1] + 1, COLUMNS_AT_ONCE):
        chunk = slice(*np.searchsorted(column, [start, start + COLUMNS_AT_ONCE]))
        # Per-chunk counts are small enough to be exact in float32.
        incidence = np.zeros((len(tokens), column[chunk][-1] - start + 1), np.float32)
        incidence[row[chunk], column[chunk] - start] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlap
