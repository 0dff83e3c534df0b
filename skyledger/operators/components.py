"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup
from skyledger.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, given edges between ``a`` and ``b``.

    A component is labelled with one of its node ids. Each iteration merges every node into the node with the
    smallest hash among itself and its neighbours. This shrinks any graph, including long chains, by a roughly
    constant fraction, so the iteration count is logarithmic in the size of the largest component. The first
    iteration prefers high-degree nodes, which contracts a star in one pass. Each iteration is materialized to
    shared storage.
    """
    a, b = F.col("a"), F.col("b")
    symmetric_edges = F.array(F.struct(a, b), F.struct(b.alias("a"), a.alias("b")))
    edges = materialize(
        edges.filter(a != b).select(F.inline(symmetric_edges)).distinct()
    )

    merges: list[DataFrame] = []
    while not edges.isEmpty():
        merges.append(
            materialize(
                _label_by_min_hash(edges, len(merges))
                if merges
                else _label_by_max_degree(edges)
            )
        )
        edges = _relabel_nodes(_relabel_nodes(edges, "a", merges[-1]), "b", merges[-1])
        edges = materialize(edges.filter(a != b).distinct())

    labels = edges.select(a.alias("node"), b.alias("component"))
    for step, step_labels in enumerate(reversed(merges)):
        labels = (
            _relabel_nodes(step_labels, "component", labels) if step else step_labels
        )
    return labels


def _label_by_max_degree(edges: DataFrame) -> DataFrame:
    degrees = edges.groupBy("b").agg(F.count("*").alias("degree"))
    node_key, neighbour_key = (
        F.struct(
            degree.alias("degree"),
            F.xxhash64(endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for degree, endpoint in ((F.count("*"), "a"), (F.col("degree"), "b"))
    )
    edges_by_node = join_lookup(edges, degrees, ["b"]).groupBy("a")
    return edges_by_node.agg(F.greatest(node_key, F.max(neighbour_key))["node"]).toDF(
        "node", "component"
    )


def _label_by_min_hash(edges: DataFrame, seed: int) -> DataFrame:
    node_key, neighbour_key = (
        F.struct(F.xxhash64(c, F.lit(seed)).alias("hash"), F.col(c).alias("node"))
        for c in "ab"
    )
    return (
        edges.groupBy("a")
        .agg(F.min(F.least(node_key, neighbour_key))["node"])
        .toDF("node", "component")
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, leaving unmatched nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = join_lookup(df, lookup, [column], "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
