import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.llm.mixing import mix_sources, build_mixing_plan
from skyledger.runtime import create_local_df
from tests.llm import brute_force
from tests.support import values

WEIGHTS = {"web": 1.0, "books": 2.0, "rare": 5.0, None: 0.05, "absent": 9.0}


@pytest.fixture(scope="module")
def inputs(spark):
    rng = random.Random(0)
    sources = (
        ["web"] * 1500
        + ["books"] * 600
        + ["rare"] * 30
        + [None] * 300
        + ["unwanted"] * 50
    )
    rows = [
        (n, "w " * int(rng.lognormvariate(3.5, 1.3)), source)
        for n, source in enumerate(sources)
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, text string, source string")
    return docs_df, create_local_df(
        spark, WEIGHTS.items(), "source string, weight double"
    )


@pytest.fixture(scope="module")
def plan(inputs):
    return build_mixing_plan(*inputs, share=1.0, max_copies=3).collect()


def test_sampling_rates_use_exponential_tilting_and_meet_targets(plan):
    by_source = {
        source: [row for row in plan if row.source == source]
        for source in {row.source for row in plan}
    }
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in brute_force.compute_mixture_targets(
        sizes, WEIGHTS, 1.0, 3
    ).items():
        rows = by_source[source]
        assert rows[0].target == pytest.approx(target)
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-5
        )
        assert sum(row.copies * row.size for row in rows) == pytest.approx(
            target, rel=0.005
        )
        duals = [
            math.log(row.rate) / row.size
            for row in rows
            if row.size and 1e-200 < row.rate < 3
        ]
        assert duals == pytest.approx(duals[:1] * len(duals))
    assert {row.copies for row in by_source["rare"] if row.size} == {3}
    assert {row.copies for row in by_source["unwanted"] if row.size} == {0}
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3 for row in plan
    )
    assert {row.copies for row in plan if not row.size} == {1}


def test_mix_matches_planned_copies_regardless_of_partitioning(inputs, plan):
    docs_df, weights_df = inputs
    mixed_df = mix_sources(docs_df.repartition(5), weights_df, share=1.0, max_copies=3)
    assert mixed_df.columns == docs_df.columns
    assert Counter(values(mixed_df, "doc_id")) == {
        row.doc_id: row.copies for row in plan if row.copies
    }


def test_weights_can_apply_to_token_counts_instead_of_word_counts(spark):
    rows = [
        (n, "w", *(("web", 5 + n % 7) if n % 3 else ("books", 30 + n % 11)))
        for n in range(900)
    ]
    rows += [(900, "w", "web", None), (901, "w", "web", -4)]
    docs_df = create_local_df(
        spark, rows, "doc_id long, text string, source string, size int"
    )
    weights_df = create_local_df(
        spark, [("web", 1.0), ("books", 1.0)], "source string, weight double"
    )
    mixed_rows = mix_sources(docs_df, weights_df, size=F.col("size")).collect()

    target_size = sum(size for *_, size in rows[:900]) / 2
    for source in ("web", "books"):
        sampled_size = sum(
            row.size for row in mixed_rows if row.source == source and row.doc_id < 900
        )
        assert sampled_size == pytest.approx(target_size, rel=0.01)
    assert sorted(tuple(row) for row in mixed_rows if row.doc_id >= 900) == rows[900:]
