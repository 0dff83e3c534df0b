import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.llm import link_counts
from skyledger.runtime import create_local_df
from tests.support import values


@pytest.fixture
def tile_rows(monkeypatch):
    """Reduce the block size and record the number of rows sent to the tiles."""
    row_counts = []
    original_visits = link_counts._visits

    def spy_on_visits(*args):
        df = original_visits(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(link_counts, "BLOCK_NODES", 16)
    monkeypatch.setattr(link_counts, "_visits", spy_on_visits)
    return row_counts


def assert_counts_agree_with_brute_force(
    spark, components: list[list[set[int]]], percent: int
) -> None:
    sets = [
        (component, tokens)
        for component, members in enumerate(components)
        for tokens in members
    ]
    frequencies = Counter(token for _, tokens in sets for token in tokens)
    rows, expected = [], []
    for node, (component, a) in enumerate(sets):
        rows.append(
            (
                node,
                component,
                1 + node % 3,
                len(a),
                [token for token in a if frequencies[token] > 1],
            )
        )
        neighbours = (
            other
            for other, (_, b) in enumerate(sets)
            if 100 * len(a & b) >= percent * len(a | b)
        )
        expected.append(
            (node, sum(1 + other % 3 for other in neighbours if other != node))
        )

    nodes_df = create_local_df(
        spark,
        rows,
        "node long, component long, copies long, size long, tokens array<long>",
    )
    postings_df = nodes_df.select("node", F.explode("tokens").alias("signature"))
    actual_df = link_counts.count_partners(nodes_df, postings_df, percent).filter(
        F.col("partners") != 0
    )
    assert values(actual_df) == [row for row in expected if row[1]]


def test_tile_rows_scale_linearly_for_dense_cluster_with_outliers(spark, tile_rows):
    rng, core = random.Random(0), range(100)
    cluster = [set(rng.sample(core, 95)) | {1000 + i} for i in range(600)]
    outliers = [set(rng.sample(core, size)) for size in (74, 76, 78)]
    assert_counts_agree_with_brute_force(spark, [cluster + outliers], 75)
    assert sum(tile_rows) < 2 * len(cluster)


def test_sets_differing_only_in_unique_tokens_are_compared_once(spark, tile_rows):
    def make_variant(i):
        gap = range(20 * (i % 4), 20 * (i % 4) + 16)
        return set(range(100)) - set(gap) | set(range(1000 * i, 1000 * i + 12 + i % 5))

    assert_counts_agree_with_brute_force(
        spark, [[make_variant(i) for i in range(1, 401)]], 75
    )
    assert sum(tile_rows) <= 40


@pytest.mark.parametrize("percent", [40, 75, 90])
def test_counts_are_exact_for_clusters_near_threshold_with_multiple_components(
    spark, tile_rows, percent
):
    rng = random.Random(percent)
    edit_limit = (100 - percent) // 3 + 2

    def make_cluster(offset, size):
        core = range(offset, offset + 40)
        extras = range(offset + 40, offset + 70)
        return [
            {
                *rng.sample(core, 40 - rng.randrange(edit_limit)),
                *rng.sample(extras, rng.randrange(edit_limit)),
            }
            for _ in range(size)
        ]

    def make_chain(offset):
        return [
            set(range(start, start + 40)) for start in range(offset, offset + 120, 2)
        ]

    components = [
        make_cluster(0, 150) + make_chain(0),
        make_cluster(1000, 60),
        make_cluster(2000, 9),
        make_chain(3000),
    ]
    assert_counts_agree_with_brute_force(spark, components, percent)
