import math
import random
import statistics
from unittest import mock

import pytest
from pyspark.sql import functions as F

from skyledger.analytics.events import storm_systems
from skyledger.analytics.sensors import compare_with_neighbours
from skyledger.operators import joins, numbering
from skyledger.operators.components import connected_components
from skyledger.operators.joins import join_many_to_many
from skyledger.operators.series import with_exponential_mean
from skyledger.operators.vicinity import build_spatial_index
from skyledger.queries.forecasts_sql import STORM_SYSTEMS_SQL
from skyledger.runtime import create_local_df
from tests import odd_tables
from tests.support import DEFAULTS, assert_same_rows, base, day, connect_duckdb, values


def haversine_km(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, position) for position in (point_a, point_b)
    )
    sin_half_dlat = math.sin((lat_a - lat_b) / 2)
    sin_half_dlon = math.sin((lon_a - lon_b) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    return 2 * 6371 * math.asin(math.sqrt(haversine))


@pytest.fixture(scope="module")
def crowded_cities():
    """City clusters at the antimeridian, the pole and a single point, dense enough for the radius to split cells."""
    rng = random.Random(5)
    dateline = [
        (rng.uniform(-0.8, 0.8), (rng.uniform(179, 181) + 180) % 360 - 180)
        for _ in range(150)
    ]
    pole = [(rng.uniform(89.3, 90), rng.uniform(-180, 180)) for _ in range(60)]
    return {
        f"c{n}": position
        for n, position in enumerate(
            dateline + pole + [(0.0, 180.0)] * 9 + [(40.0, 40.0)]
        )
    }


def make_location_rows(cities):
    return [
        {"location_id": city, "latitude": lat, "longitude": lon}
        for city, (lat, lon) in cities.items()
    ]


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark):
    left = create_local_df(
        spark,
        [("hot", 0)] * 30 + [("hot", 1), ("cold", 2), ("alone", 3), (None, 4)],
        "k string, a int",
    )
    right = create_local_df(
        spark,
        [("hot", n % 3) for n in range(20)] + [("cold", 5), (None, 6)],
        "k string, b int",
    )
    joined_df = join_many_to_many(left, right, ["k"], tile_rows=4)
    assert values(joined_df) == values(left.join(right, "k"))
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < joined_df.count() / 2
    )


def test_tiled_join_replicates_only_hot_keys_and_scales_partition_count(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "OUTPUT_ROWS_PER_TASK", 1000)
    df = spark.range(1000).selectExpr("greatest(id, 9) AS k")
    with mock.patch.object(
        joins, "materialize", wraps=joins.materialize
    ) as materialize_spy:
        joined_df = join_many_to_many(df, df.filter("k = 9"), ["k"], tile_rows=4)
    assert [call.args[0].count() for call in materialize_spy.call_args_list] == [
        1,
        10,
        10,
    ]
    assert joined_df.count() == 100 and joined_df.rdd.getNumPartitions() == 11


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(7)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1000, 1100)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))

    labels_df = connected_components(create_local_df(spark, edges, "a long, b long"))
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert values(components_df, "nodes") == sorted(
        map(sorted, set(component_by_node.values()))
    )


def test_neighbour_medians_match_brute_force(spark, crowded_cities):
    rng = random.Random(6)
    readings = [
        (city, date, float(rng.randrange(25)))
        for city in crowded_cities
        for date, reporting_rate in ((day(1), 1), (day(2), 0.125))
        if rng.random() < reporting_rate
    ]
    expected = []
    for city, date, temp in readings:
        neighbour_temps = [
            other_temp
            for other_city, other_date, other_temp in readings
            if other_city != city
            and other_date == date
            and haversine_km(crowded_cities[city], crowded_cities[other_city]) <= 50
        ]
        median = statistics.median(neighbour_temps) if neighbour_temps else None
        expected.append(
            (
                city,
                date,
                temp,
                len(neighbour_temps),
                median,
                len(neighbour_temps) >= 3 and abs(temp - median) > 8,
            )
        )

    current_df = base(
        spark,
        "current",
        *({"location_id": c, "date": d, "temp_c": t} for c, d, t in readings),
    )
    location_df = base(spark, "location", *make_location_rows(crowded_cities))
    assert_same_rows(
        compare_with_neighbours(current_df, location_df).collect(), expected
    )


def test_storm_systems_match_sql_for_dense_clusters(spark, crowded_cities, tmp_path):
    rng = random.Random(8)
    storms = [
        {"location_id": city, "date": day(n), "maxwind_kph": 20.0}
        for city in crowded_cities
        for n in range(1, 9)
        if rng.random() < 0.07
    ]
    tables = {
        "base_forecast": storms,
        "base_location": make_location_rows(crowded_cities),
    }
    odd_tables.write_tables(
        tmp_path,
        {name: [{**DEFAULTS, **row} for row in rows] for name, rows in tables.items()},
    )
    systems_df = storm_systems(
        base(spark, "forecast", *storms),
        base(spark, "location", *tables["base_location"]),
    )
    assert_same_rows(
        systems_df.collect(),
        connect_duckdb(tmp_path).execute(STORM_SYSTEMS_SQL).fetchall(),
    )


@pytest.fixture
def two_crowds():
    """Two dense grid cells, spaced so that only part of the other cell is within each site's radius."""
    rng = random.Random(3)
    return {
        f"c{n}": (10.0, 0.1 + rng.uniform(0, 0.02) + 0.46 * (n % 2)) for n in range(120)
    }


@pytest.fixture
def busiest_task(monkeypatch):
    """Force small join tiles and return a callable giving the largest fraction of candidate site pairs in one task."""
    max_fractions = []

    def join_with_small_tiles(left, right, keys):
        pairs_df = join_many_to_many(left, right, keys, tile_rows=8)
        if "x" in pairs_df.columns:
            partition_sizes = values(
                pairs_df.groupBy(F.spark_partition_id()).count(), "count"
            )
            max_fractions.append(max(partition_sizes) / sum(partition_sizes))
        return pairs_df

    monkeypatch.setattr(joins, "OUTPUT_ROWS_PER_TASK", 200)
    for module in ("events", "sensors"):
        monkeypatch.setattr(
            f"skyledger.analytics.{module}.join_many_to_many", join_with_small_tiles
        )
    return lambda: max(max_fractions)


def test_storm_systems_distribute_distance_checks_across_tasks(
    spark, two_crowds, busiest_task
):
    storms = (
        {"location_id": city, "date": day(1), "maxwind_kph": 20.0}
        for city in two_crowds
    )
    systems_df = storm_systems(
        base(spark, "forecast", *storms),
        base(spark, "location", *make_location_rows(two_crowds)),
    )
    assert values(systems_df, "locations") == [120] and busiest_task() < 0.3


def test_neighbour_comparison_distributes_distance_checks_across_tasks(
    spark, two_crowds, busiest_task
):
    readings = (
        {"location_id": city, "date": day(1), "temp_c": 1.0} for city in two_crowds
    )
    result_df = compare_with_neighbours(
        base(spark, "current", *readings),
        base(spark, "location", *make_location_rows(two_crowds)),
    )
    for city, neighbour_count in values(result_df, "location_id", "neighbours"):
        assert (
            neighbour_count
            == sum(
                haversine_km(two_crowds[city], position) <= 50
                for position in two_crowds.values()
            )
            - 1
        )
    assert result_df.count() == 120 and busiest_task() < 0.3


def test_spatial_index_avoids_pairwise_expansion_of_dense_cluster(spark):
    columns = (
        "string(id) AS location_id",
        "48 + id / 1e5 AS latitude",
        "11 + id % 70 / 1e3 AS longitude",
    )
    cluster_df = spark.range(5000).selectExpr(*columns)
    whole_cell_flags = values(build_spatial_index(cluster_df, 50).reach, "whole")
    assert all(whole_cell_flags) and len(whole_cell_flags) <= 8 * 5000


def test_row_numbers_follow_sort_order_with_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(numbering, "COPIES_PER_CHUNK", 7)
    words = [f"w{n % 97}" for n in range(200)] + ["w5"] * 100 + [None]
    df = create_local_df(spark, [(word,) for word in words], "word string")
    numbered_df = numbering.number_rows(df, ["word"], "position")
    assert numbered_df.collect() == list(enumerate([None, *sorted(words[:-1])], 1))


@pytest.mark.parametrize("weight", [0.3, 0.99])
def test_exponential_mean_matches_recurrence_on_long_series(spark, weight):
    rng = random.Random(9)
    series = [("Avel", day(2 * n), rng.uniform(-30, 40)) for n in range(5000)]
    expected, ewma = [], series[0][2]
    for row in series:
        ewma = weight * row[2] + (1 - weight) * ewma
        expected.append((*row, ewma))
    df = create_local_df(spark, series, "city string, date date, temp double")
    assert_same_rows(
        with_exponential_mean(df, "city", "temp", weight, "smooth").collect(), expected
    )
