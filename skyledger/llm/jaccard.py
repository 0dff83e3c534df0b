"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Documents with identical shingle sets are collapsed into one node. Shingles unique to a node are only counted.
2. Shared shingles are sorted by node frequency, and each node is indexed by its prefix signatures: individual
   rare shingles and combinations of frequent ones (see ``prefixes``).
3. Candidate pairs that share a signature are verified against their sets, and the resulting links are merged into
   connected components.

A thousand near duplicates produce half a million links, but about a thousand are enough to connect them. Each node
is therefore first compared with two members of its buckets, repeating while this is cost-effective. A final pass
checks all pairs that are still in different components, so no link between components is missed.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_parent_indices, iter_batch_slices
from skyledger.llm.columns import pack_doc_struct, null_safe_key, unpack_doc_struct
from skyledger.llm.exchange import exchanging
from skyledger.llm.link_counts import count_partners
from skyledger.llm.prefixes import PrefixScheme
from skyledger.llm.removal import bitmap_anti_join
from skyledger.llm.shingles import summarise_shingle_set, find_shared_shingles
from skyledger.operators.components import connected_components
from skyledger.operators.joins import join_lookup, join_many_to_many, union_by_name
from skyledger.runtime import materialize

SHINGLE_WORDS = 5
TOKENS_PER_BATCH = 1 << 19
SKETCH_LONGS = 16
TILE_ROWS = 128
# At or below this many comparisons per unresolved posting, an exhaustive pass is cheaper than another probe round.
CHEAP_COMPARISONS = 64

DIGEST_COLUMNS = ["high", "low"]


class SimilarPairs(NamedTuple):
    """Result of the similarity self-join.

    ``members`` holds each row's ``doc_id`` and ``representative``. ``pairs`` holds each link's ``left_id``,
    ``right_id`` and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    scheme: PrefixScheme = PrefixScheme(),
) -> SimilarPairs:
    """Return each similar pair of distinct shingle sets once, using the criteria of ``find_near_duplicate_groups``.

    Documents with identical sets are represented by their minimum id, and documents without words by their own id.
    The output is quadratic in the size of a near-duplicate group, so prefer ``find_near_duplicate_groups`` when
    only the groups are needed.
    """
    with exchanging(docs.sparkSession):
        members, nodes, sets = _build_shingle_tables(docs, shingle_size, scheme)
        links = _find_all_links(sets, scheme)
    for side in "ab":
        links = join_lookup(
            links, nodes.selectExpr(f"node AS {side}", f"first_id AS id_{side}"), [side]
        )
    sorted_ids = F.array_sort(F.array("id_a", "id_b"))
    id_cols = sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id")
    members = join_lookup(members, nodes.drop("size"), DIGEST_COLUMNS, "left")
    representative = F.coalesce("first_id", "doc_id").alias("representative")
    return SimilarPairs(
        members.select("doc_id", representative), links.select(*id_cols, "similarity")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    scheme: PrefixScheme = PrefixScheme(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its connected component).

    Two documents are linked if the Jaccard similarity of their sets of ``shingle_size``-word shingles is greater
    than or equal to ``scheme.percent``. A shorter text forms a single shingle. A null or blank text has no shingles
    and is never linked, even to identical texts. Rows that share an id are treated as separate documents. Rows with
    a null id are linked as usual, but are ignored when choosing the ``component_id``.
    """
    return _group(docs, shingle_size, scheme).select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id"
    )


def count_links(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    scheme: PrefixScheme = PrefixScheme(),
) -> DataFrame:
    """Return the output of ``find_near_duplicate_groups`` plus ``n_links``, each row's number of direct neighbours.

    Exact duplicates and repeated rows each count, without generating their pairs. Rows without words have no links.
    Links between distinct sets are all counted per component, without being materialized (see ``link_counts``).
    """
    with exchanging(docs.sparkSession):
        members, nodes, sets = _build_shingle_tables(docs, shingle_size, scheme)
        postings = _build_postings(sets, scheme)
        components = _find_components(postings, sets, scheme)
        nodes = materialize(
            nodes.join(
                members.groupBy(*DIGEST_COLUMNS).agg(F.count("*").alias("copies")),
                DIGEST_COLUMNS,
            )
        )
        linked_sets = (
            sets.drop("frequencies")
            .join(components, "node")
            .join(nodes.select("node", "copies"), "node")
        )
        neighbour_counts = materialize(
            count_partners(materialize(linked_sets), postings, scheme.percent)
        )

    nodes = nodes.join(neighbour_counts, "node", "left")
    n_links = (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("partners")).alias(
        "n_links"
    )
    assignments = _assign_groups(members, nodes, components, n_links)
    return assignments.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    scheme: PrefixScheme = PrefixScheme(),
) -> DataFrame:
    """Deduplicate each group from ``find_near_duplicate_groups``, keeping one unmodified row with the minimum id.

    Rows without words belong to no group and are always retained.
    """
    join_keys = ["id_key", "text_key"]
    members = _group(docs, shingle_size, scheme).filter(F.col("size") > 0)
    members = members.groupBy("group", "doc_id", "text_key").agg(
        F.count("*").alias("rows")
    )
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    members = materialize(
        members.withColumns({"rank": rank, "id_key": null_safe_key(F.col("doc_id"))})
    )
    members = join_lookup(
        members, members.groupBy("group").agg(F.min("rank").alias("best")), ["group"]
    )
    is_canonical = F.col("rank") == F.col("best")
    duplicates = materialize(
        members.filter(~is_canonical | (F.col("rows") > 1)).select(
            *join_keys, is_canonical.alias("stays")
        )
    )

    keyed_docs = pack_doc_struct(
        docs, id_key=null_safe_key(F.col("doc_id")), text_key=F.xxhash64("text")
    )
    deduped = bitmap_anti_join(keyed_docs, duplicates, join_keys)
    canonical_duplicates = duplicates.filter("stays")
    if not canonical_duplicates.isEmpty():
        grouped = keyed_docs.join(canonical_duplicates, join_keys, "left_semi").groupBy(
            *join_keys
        )
        deduped = union_by_name(
            [
                deduped,
                grouped.agg(
                    F.min_by("doc", F.xxhash64(F.col("doc").cast("string"))).alias(
                        "doc"
                    )
                ),
            ]
        )
    return unpack_doc_struct(deduped)


def _group(docs: DataFrame, shingle_size: int, scheme: PrefixScheme) -> DataFrame:
    with exchanging(docs.sparkSession):
        members, nodes, sets = _build_shingle_tables(docs, shingle_size, scheme)
        components = _find_components(_build_postings(sets, scheme), sets, scheme)
    return _assign_groups(members, nodes, components)


def _assign_groups(
    members: DataFrame, nodes: DataFrame, components: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Assign each row to its near-duplicate group.

    Returns ``doc_id``, ``text_key``, set ``size``, ``group``, ``component_id`` and any node-level ``extra_cols``.
    """
    linked_nodes = nodes.join(components, "node")
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("least_id")
    )
    linked_nodes = join_lookup(linked_nodes, component_ids, ["component"]).select(
        "node", "component", "least_id"
    )
    joined = join_lookup(
        members,
        nodes.drop("size").join(linked_nodes, "node", "left"),
        DIGEST_COLUMNS,
        "left",
    )
    group = F.coalesce("component", "node")
    component_id = F.coalesce("least_id", "first_id", "doc_id")
    return joined.select(
        "doc_id",
        "text_key",
        "size",
        group.alias("group"),
        component_id.alias("component_id"),
        *extra_cols,
    )


def _build_shingle_tables(
    docs: DataFrame, shingle_size: int, scheme: PrefixScheme
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row set digests, numbered nodes with their ``first_id``, and the ``_build_ordered_sets`` output."""
    if shingle_size < 1 or not 0 < scheme.percent <= 100:
        raise ValueError("needs words >= 1 and 0 < percent <= 100")
    set_summary = summarise_shingle_set(F.col("text"), shingle_size).alias("set")
    members = docs.select("doc_id", F.xxhash64("text").alias("text_key"), set_summary)
    members = materialize(members.select("doc_id", "text_key", "set.*"))
    nodes = (
        members.filter(F.col("size") > 0)
        .groupBy(*DIGEST_COLUMNS, "size")
        .agg(F.min("doc_id").alias("first_id"))
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))
    shared_shingles = find_shared_shingles(
        docs, shingle_size, nodes.agg(F.sum("size")).first()[0] or 0
    )
    return members, nodes, _build_ordered_sets(shared_shingles, nodes, scheme.percent)


def _build_ordered_sets(
    shared_shingles: DataFrame, nodes: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return nodes with enough shared ``tokens`` to meet the threshold, sorting tokens by ascending ``frequencies``."""

    def has_min_overlap(tokens: str) -> Column:
        return F.size(tokens).cast("long") * 100 >= F.col("size") * threshold_pct

    sets = materialize(
        shared_shingles.join(nodes, DIGEST_COLUMNS)
        .filter(has_min_overlap("shingles"))
        .select("node", "size", "shingles")
    )
    postings = sets.select("node", "size", F.explode("shingles").alias("token"))

    frequencies = (
        postings.groupBy("token")
        .agg(F.count("*").alias("frequency"))
        .filter(F.col("frequency") > 1)
    )
    ranked = join_lookup(postings, frequencies, ["token"]).groupBy("node", "size")
    ranked = ranked.agg(
        F.sort_array(F.collect_list(F.struct("frequency", "token"))).alias("ranked")
    )
    token_cols = F.col("ranked.token").alias("tokens"), F.col("ranked.frequency").alias(
        "frequencies"
    )
    return materialize(
        ranked.filter(has_min_overlap("ranked")).select("node", "size", *token_cols)
    )


def _build_postings(sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Build the inverted index, with one row per node and signature. Each node starts in its own ``component``."""
    postings = sets.mapInArrow(
        lambda batches: _index(batches, scheme),
        "signature long, node long, size long, reach long",
    )
    return materialize(postings).withColumn("component", F.col("node"))


def _find_all_links(sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return each linked pair of nodes ``a`` and ``b`` once, with its ``similarity``."""
    candidates = _generate_remaining_pairs(
        _filter_unresolved_postings(_build_postings(sets, scheme), 0),
        sets,
        scheme.percent,
    )
    return _verify_pairs(candidates, sets, scheme.percent)


def _find_components(
    postings: DataFrame, sets: DataFrame, scheme: PrefixScheme
) -> DataFrame:
    """Return the connected ``component`` of each linked ``node``."""
    components = postings.select("node", "component").limit(0)
    links = []
    prev_cost = None

    for iteration in count():
        unresolved = materialize(_filter_unresolved_postings(postings, iteration))
        num_unresolved, cost = unresolved.agg(
            F.count("*"), F.sum(F.when(F.col("outsider"), F.col("members")))
        ).first()
        if not cost:
            return components
        is_last = prev_cost is not None and (
            cost <= CHEAP_COMPARISONS * num_unresolved or 2 * cost > prev_cost
        )
        pairs = (
            _generate_remaining_pairs(unresolved, sets, scheme.percent)
            if is_last
            else _generate_probe_pairs(unresolved)
        )
        links.append(
            materialize(_verify_pairs(pairs, sets, scheme.percent).select("a", "b"))
        )
        if not links[-1].isEmpty():
            components = materialize(connected_components(union_by_name(links)))
        if is_last:
            return components
        postings = join_lookup(
            unresolved.select("signature", "node", "size", "reach"),
            components,
            ["node"],
            "left",
        )
        postings = postings.withColumn("component", F.coalesce("component", "node"))
        prev_cost = cost


def _index(
    batches: Iterator[pa.RecordBatch], scheme: PrefixScheme
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_batch_slices(
            batch["tokens"].offsets.to_numpy().astype(np.int64), TOKENS_PER_BATCH
        ):
            nodes, sizes, tokens, frequencies = (
                col.to_numpy(zero_copy_only=False) for col in batch[row_slice].columns
            )
            node_signatures = [
                scheme.signatures(
                    int(size), node_tokens.view(np.uint64), token_frequencies
                )
                for size, node_tokens, token_frequencies in zip(
                    sizes, tokens, frequencies, strict=True
                )
            ]
            row_idx = lengths_to_parent_indices(
                [len(signatures) for signatures, _ in node_signatures]
            )
            signatures, size_limits = map(
                np.concatenate, zip(*node_signatures, strict=True)
            )
            yield pa.record_batch(
                {
                    "signature": signatures.view(np.int64),
                    "node": nodes[row_idx],
                    "size": sizes[row_idx],
                    "reach": size_limits,
                }
            )


def _filter_unresolved_postings(postings: DataFrame, iteration: int) -> DataFrame:
    """Keep the postings that could still link two components within their bucket.

    ``reach`` is the largest set size a posting can match, and ``outsider`` flags postings outside the bucket's
    largest component. ``hub`` is the member with the most slack (``reach - size``), and ``probe`` is a random
    member. The smaller set of any link has ``reach >= size``, so buckets whose hub fails this check are pruned.
    """
    size, size_limit = F.col("size"), F.col("reach")
    random_rank = F.when(
        size_limit >= size, F.xxhash64("signature", "node", F.lit(iteration))
    )
    component_stats = postings.groupBy("signature", "component").agg(
        F.count("*").alias("members"),
        F.min(size).alias("least_size"),
        F.max(size_limit).alias("most_reach"),
        F.max(
            F.struct(
                (size_limit - size).alias("rank"), "node", "size", "reach", "component"
            )
        ).alias("hub"),
        F.max(
            F.struct(random_rank.alias("rank"), "node", "size", "reach", "component")
        ).alias("probe"),
    )
    buckets = component_stats.groupBy("signature").agg(
        F.count("*").alias("components"),
        F.sum("members").alias("members"),
        F.max(F.struct("members", "hub", "component"))["component"].alias("largest"),
        F.min("least_size").alias("least_size"),
        *(F.max(name).alias(name) for name in ("most_reach", "hub", "probe")),
    )
    buckets = buckets.filter((F.col("components") > 1) & (F.col("hub.rank") >= 0))
    unresolved = join_lookup(postings, buckets, ["signature"])
    unresolved = unresolved.filter(
        (size_limit >= F.col("least_size")) & (size <= F.col("most_reach"))
    )

    def null_if_ineligible(name: str) -> Column:
        other = F.col(name)
        is_eligible = (
            (other["size"] <= size_limit)
            & (size <= other["reach"])
            & (other["component"] != F.col("component"))
        )
        return F.when(
            is_eligible,
            F.struct(other["rank"].alias("rank"), other["node"].alias("node")),
        ).alias(name)

    is_outside_largest = (F.col("component") != F.col("largest")).alias("outsider")
    return unresolved.select(
        *postings.columns,
        "members",
        is_outside_largest,
        null_if_ineligible("hub"),
        null_if_ineligible("probe"),
    )


def _generate_probe_pairs(unresolved: DataFrame) -> DataFrame:
    """Generate up to two candidate pairs per node, using the top-ranked hub and one probe from its buckets."""
    candidate_nodes = F.array_compact(
        F.array(F.max("hub")["node"], F.max("probe")["node"])
    )
    candidates = (
        unresolved.filter("outsider")
        .groupBy("node")
        .agg(candidate_nodes.alias("partners"))
    )
    return candidates.select("node", F.explode("partners").alias("other"))


def _generate_remaining_pairs(
    unresolved: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Pair each ``outsider`` posting with the members of other components in its bucket, pruning impossible matches.

    Pruning uses the ``reach`` size limit and a parity sketch. The Hamming distance between two sketches is a lower
    bound on the size of the sets' symmetric difference, since each differing bit requires a token in only one set.
    """
    sketch = F.arrow_udf(_build_parity_sketch, "array<long>")("tokens")
    sketches = sets.select(
        "node", (F.col("size") - F.size("tokens")).alias("own"), sketch.alias("sketch")
    )
    postings = materialize(
        join_lookup(unresolved.drop("members", "hub", "probe"), sketches, ["node"])
    )
    fields = F.struct("node", "size", "reach", "component", "own", "sketch", "outsider")
    left_postings = postings.filter("outsider").select("signature", fields.alias("x"))
    pairs = join_many_to_many(
        left_postings,
        postings.select("signature", fields.alias("y")),
        ["signature"],
        TILE_ROWS,
    )

    x, y = F.col("x"), F.col("y")
    hamming_distance = sum(
        F.bit_count(x["sketch"][i].bitwiseXOR(y["sketch"][i]))
        for i in range(SKETCH_LONGS)
    )
    is_unresolved = (x["component"] != y["component"]) & (
        ~y["outsider"] | (x["node"] < y["node"])
    )
    in_size_bound = (x["size"] <= y["reach"]) & (y["size"] <= x["reach"])
    in_sketch_bound = (hamming_distance + x["own"] + y["own"]) * (
        100 + threshold_pct
    ) <= (x["size"] + y["size"]) * (100 - threshold_pct)
    return pairs.filter(is_unresolved & in_size_bound & in_sketch_bound).select(
        x["node"].alias("node"), y["node"].alias("other")
    )


def _build_parity_sketch(tokens: pa.Array) -> pa.Array:
    hashes = tokens.flatten().to_numpy() >> 16
    row_idx = lengths_to_parent_indices(tokens.value_lengths().to_numpy())
    sketches = np.zeros(len(tokens) * SKETCH_LONGS, np.int64)
    np.bitwise_xor.at(
        sketches,
        row_idx * SKETCH_LONGS + (hashes >> 6) % SKETCH_LONGS,
        1 << (hashes & 63),
    )
    return pa.ListArray.from_arrays(
        np.arange(0, len(sketches) + 1, SKETCH_LONGS), sketches
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the (``node``, ``other``) pairs that meet the Jaccard threshold, as links between ``a`` and ``b``."""
    pairs = pairs.select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")
    ).distinct()
    for side in "ab":
        set_lookup = sets.select(
            F.col("node").alias(side), F.struct("size", "tokens").alias(f"set_{side}")
        )
        pairs = join_lookup(pairs, set_lookup, [side])
    overlap = F.size(F.array_intersect("set_a.tokens", "set_b.tokens")).cast("long")
    total_size = F.col("set_a.size") + F.col("set_b.size")
    matches = pairs.filter(
        overlap * (100 + threshold_pct) >= total_size * threshold_pct
    )
    return matches.select(
        "a", "b", (overlap / (total_size - overlap)).alias("similarity")
    )
