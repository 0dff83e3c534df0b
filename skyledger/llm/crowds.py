"""Link counting for dense near-duplicate clusters (crowds), avoiding most pairwise set comparisons.

A cluster's *core* is the tokens present in more than half of its sets. A set's *difference* is its symmetric
difference with the core, and its *slack* is its remaining margin against the similarity threshold. Two sets are
linked if and only if the sum of their slacks, plus ``2 * (100 + percent)`` per token in both differences, is
non-negative. Pairs that link on slack alone are therefore counted with a running sum. Any other pair must share
a difference token. Sets that are identical except for tokens unique to their own difference form an
*equivalence class* and are compared through a single representative.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import is_run_start
from skyledger.operators.joins import join_lookup, union_by_name
from skyledger.runtime import materialize

EQUIVALENCE_KEY = ["component", "slack", "tokens"]


def compute_slack(size: Column, diff_size: Column, percent: int) -> Column:
    """Return the slack of a set of ``size`` tokens. Without a core, ``diff_size`` equals ``size``."""
    return size * (100 - percent) - diff_size * (100 + percent)


def find_cores(sets: DataFrame) -> DataFrame:
    """Return each dense ``component`` with its ``core``. Dense means the core is at least half the mean set size."""
    totals = sets.groupBy("component").agg(
        F.count("*").alias("nodes"), F.avg("size").alias("mean_size")
    )
    counts = sets.select("component", "tokens").mapInArrow(
        _count_tokens, "component long, token long, count long"
    )
    counts = counts.groupBy("component", "token").agg(F.sum("count").alias("count"))
    majority_tokens = join_lookup(counts, totals, ["component"]).filter(
        2 * F.col("count") > F.col("nodes")
    )
    cores = majority_tokens.groupBy("component", "mean_size").agg(
        F.collect_list("token").alias("core")
    )
    return cores.filter(F.size("core") >= F.col("mean_size") / 2).select(
        "component", "core"
    )


def diff_against_cores(sets: DataFrame, cores: DataFrame, percent: int) -> DataFrame:
    """Return each node of a dense cluster with its ``slack`` and its shared difference ``tokens``, rarest first.

    A pair that does not link on slack alone must share at least ``least_common`` of these tokens.
    """
    size = F.col("size")
    core_size = F.size("core").cast("long")
    difference = F.concat(
        F.array_except("tokens", "core"), F.array_except("core", "tokens")
    )
    diff_df = join_lookup(sets, cores, ["component"]).withColumn(
        "difference", difference
    )
    diff_df = diff_df.withColumn(
        "slack",
        compute_slack(size, size - F.size("tokens") + F.size("difference"), percent),
    )
    # Each shared token adds 2 * (100 + percent), but lowers the other set's slack from the core's by >= 2 * percent.
    min_overlap = F.greatest(
        F.ceil(-(F.col("slack") + core_size * (100 - percent)) / 200), F.lit(1)
    )
    node_columns = ["node", "component", "copies", "slack", "least_common"]
    diff_df = materialize(
        diff_df.withColumn("least_common", min_overlap).select(
            *node_columns, "difference"
        )
    )

    postings = diff_df.select(
        *node_columns, F.explode_outer("difference").alias("token")
    )
    counts = postings.groupBy("component", "token").count().filter(F.col("count") > 1)
    ranked = F.sort_array(
        F.collect_list(F.when(F.col("count").isNotNull(), F.struct("count", "token")))
    )
    postings = join_lookup(postings, counts, ["component", "token"], "left")
    return postings.groupBy(*node_columns).agg(ranked["token"].alias("tokens"))


def group_equivalent_nodes(members: DataFrame) -> DataFrame:
    """Reduce the output of ``diff_against_cores`` to one ``node`` per equivalence class, summing ``copies``.

    Two classes that link only through their differences share at least one ``prefix`` token.
    """
    classes = members.groupBy(*EQUIVALENCE_KEY, "least_common").agg(
        F.min("node").alias("node"), F.sum("copies").alias("copies")
    )
    prefix_length = F.greatest(
        F.size("tokens") - F.col("least_common") + 1, F.lit(0)
    ).cast("int")
    return classes.select(
        *EQUIVALENCE_KEY,
        "node",
        "copies",
        F.slice("tokens", 1, prefix_length).alias("prefix")
    )


def count_member_partners(
    members: DataFrame, classes: DataFrame, pairwise_counts: DataFrame, percent: int
) -> DataFrame:
    """Return the total ``partners`` of each ``node``, given the ``pairwise_counts`` from comparing classes."""
    slack = F.col("slack")
    links_within_class = slack + F.size("tokens").cast("long") * (100 + percent) >= 0
    same_class_count = F.when(links_within_class & (slack < 0), F.col("copies"))
    total_count = (
        F.zeroifnull("by_slack")
        + F.zeroifnull("partners")
        + F.zeroifnull(same_class_count)
    )
    totals = join_lookup(
        classes, _count_links_by_slack(classes), ["component", "slack"]
    ).join(pairwise_counts, "node", "left")
    joined_df = join_lookup(
        members,
        totals.select(*EQUIVALENCE_KEY, total_count.alias("reached")),
        EQUIVALENCE_KEY,
    )
    self_count = F.when(links_within_class, F.col("copies")).otherwise(0)
    return joined_df.select("node", (F.col("reached") - self_count).alias("partners"))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate set counts by component and token per batch, since a dense cluster repeats the same few tokens."""
    for batch in batches:
        token = batch["tokens"].flatten().to_numpy()
        component = np.repeat(
            batch["component"].to_numpy(), batch["tokens"].value_lengths().to_numpy()
        )
        order = np.lexsort((token, component))
        run_starts = np.flatnonzero(is_run_start(component[order], token[order]))
        rows = order[run_starts]
        counts = np.diff(run_starts, append=len(order))
        yield pa.record_batch(
            {"component": component[rows], "token": token[rows], "count": counts}
        )


def _count_links_by_slack(classes: DataFrame) -> DataFrame:
    """For each ``slack`` in a cluster, count the copies whose slack is at least ``-slack``, as ``by_slack``.

    Each window partition holds a cluster's distinct slacks, so its size is bounded by the length of its texts.
    """
    slack_counts = classes.groupBy("component", "slack").agg(
        F.sum("copies").alias("copies")
    )
    levels_df = slack_counts.select(
        "component", F.col("slack").alias("level"), "copies"
    )
    thresholds_df = slack_counts.select(
        "component", (-F.col("slack")).alias("level"), "slack"
    )
    window = Window.partitionBy("component").orderBy(F.desc("level"))
    running_total = F.sum("copies").over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals_df = union_by_name([levels_df, thresholds_df]).select(
        "component", "slack", running_total.alias("by_slack")
    )
    return totals_df.filter(F.col("slack").isNotNull())
