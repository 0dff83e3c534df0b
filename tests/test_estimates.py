"""Compare sketches with exact results and evaluate ML models on held-out data."""

import bisect
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.analytics import sketches
from skyledger.config.rules import load_rules
from skyledger.learning import plausibility, rain, temperature, zones
from skyledger.operators.quality import filter_valid_rows
from skyledger.queries import estimates
from skyledger.queries.estimates import FIRST_HELD_OUT_DAY
from skyledger.queries.shared_sql import OBSERVATIONS, LATEST_LOCATIONS, TEMPERATURES
from skyledger.runtime import create_local_df
from skyledger.schemas import RECORD_KINDS
from skyledger.sources.dataset import Dataset
from tests.support import assert_same_rows, base, day, connect_duckdb, values


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.01"


@pytest.fixture(params=["sample", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def mean_squared_error(rows, prediction_col, label_col):
    return np.mean([(row[prediction_col] - row[label_col]) ** 2 for row in rows])


def test_percentiles_are_input_values_within_rank_tolerance(spark, folder):
    max_temps_sql = f"""SELECT country, list(maxtemp_c ORDER BY maxtemp_c) FROM staged_forecast LEFT JOIN {LATEST_LOCATIONS}
        USING (location_id) WHERE maxtemp_c NOTNULL GROUP BY country"""
    temps_by_country = dict(connect_duckdb(folder).execute(max_temps_sql).fetchall())
    rows = estimates.approx_temperature_percentiles(spark, folder).collect()
    assert {row.country: row.n for row in rows} == {
        country: len(temps) for country, temps in temps_by_country.items()
    }
    for row in rows:
        for name, quantile in sketches.PERCENTILES.items():
            min_rank = bisect.bisect_left(temps_by_country[row.country], row[name]) + 1
            max_rank = bisect.bisect_right(temps_by_country[row.country], row[name])
            tolerance = 0.005 * row.n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.n <= max_rank + tolerance
            )


def test_city_counts_are_within_tolerance_and_row_counts_are_exact(spark, folder):
    periods_sql = """SELECT unnest(['day', 'week', 'all']) AS level, location_id,
        unnest([load_day, date_trunc('week', load_day)::DATE, (SELECT min(load_day) FROM staged_forecast)]) AS start
        FROM staged_forecast"""
    counts_sql = f"SELECT level, start, count(*), count(DISTINCT location_id) FROM ({periods_sql}) GROUP BY ALL ORDER BY ALL"
    exact_counts = connect_duckdb(folder).execute(counts_sql).fetchall()
    for actual, expected in zip(
        values(estimates.approx_reporting_locations(spark, folder)),
        exact_counts,
        strict=True,
    ):
        assert actual[:3] == expected[:3] and actual[3] == pytest.approx(
            expected[3], rel=0.05, abs=2
        )


def test_merges_high_cardinality_daily_sketches(spark):
    columns = (
        "string(id % 200000) AS location_id",
        "date'2024-01-01' + int(id / 1e5) AS load_day",
    )
    df = spark.range(300_000).selectExpr(*columns)
    actual = values(
        sketches.estimate_distinct_cities(sketches.daily_city_sketches(df)),
        "level",
        "locations",
    )
    assert [count for _, count in actual] == pytest.approx(
        [200_000, 100_000, 100_000, 100_000, 200_000], rel=0.05
    )


def test_heavy_hitter_thresholds_hold_at_high_cardinality(spark):
    counts = Counter(
        {
            "flood": 33_000,
            "just": 1_000,
            "under": 499,
            **{f"c{n}": 1 for n in range(65_501)},
        }
    )
    ids = list(counts.elements())
    random.Random(2).shuffle(ids)
    df = create_local_df(
        spark, [(city,) for city in ids], "location_id string"
    ).repartition(7)
    actual = sketches.find_frequent_cities(df).collect()
    assert {row.location_id for row in actual} == {"flood", "just"}
    assert all(
        row.total_rows == 100_000
        and abs(row.estimated_rows - counts[row.location_id]) <= 500
        for row in actual
    )


def test_finds_heavy_hitters_in_staged_forecasts(spark, folder):
    counts = dict(
        connect_duckdb(folder)
        .execute("SELECT location_id, count(*) FROM staged_forecast GROUP BY ALL")
        .fetchall()
    )
    total = sum(counts.values())
    actual = {
        row.location_id: row.estimated_rows
        for row in estimates.approx_heavy_locations(spark, folder).collect()
    }
    assert {city for city, count in counts.items() if count >= total / 100} <= set(
        actual
    )
    assert all(
        counts[city] >= total / 200 >= abs(estimate - counts[city])
        for city, estimate in actual.items()
    )


def within_cluster_sum_of_squares(points, labels):
    return sum(
        points[labels == zone].var(axis=0).sum() * (labels == zone).sum()
        for zone in set(labels)
    )


def test_clustering_is_near_optimal_on_random_data(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(200, 4))
    points, inertias = (points - points.mean(axis=0)) / points.std(axis=0), []
    for _ in range(100):
        labels = rng.integers(6, size=len(points))
        for _ in range(30):
            centroids = np.array(
                [points[labels == zone].mean(axis=0) for zone in set(labels)]
            )
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        inertias.append(within_cluster_sum_of_squares(points, labels))

    columns = (
        "location_id",
        "mintemp_c",
        "avgtemp_c",
        "maxtemp_c",
        "avghumidity",
        "uv",
    )
    cities = (
        dict(zip(columns, [f"c{n:03}", 0.0, *point], strict=True))
        for n, point in enumerate(points.tolist())
    )
    labels = np.array(
        [
            row[-1]
            for row in values(
                zones.cluster_climate_zones(base(spark, "forecast", *cities))
            )
        ]
    )
    assert (
        0.4 * points.size
        < within_cluster_sum_of_squares(points, labels)
        <= 1.1 * min(inertias)
    )


def test_zones_explain_most_of_the_variance(spark, folder):
    rows = estimates.climate_zones(spark, folder).collect()
    means_sql = """SELECT location_id, avg(avgtemp_c), avg(maxtemp_c - mintemp_c), avg(avghumidity), avg(uv)
        FROM base_forecast GROUP BY location_id"""
    complete_rows = [
        row
        for row in connect_duckdb(folder).execute(means_sql).fetchall()
        if None not in row
    ]
    assert_same_rows([row[:-1] for row in rows], complete_rows)
    if rows:
        points = np.array([row[1:-1] for row in rows])
        labels = np.array([row.zone for row in rows])
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assert (
            set(labels) <= set(range(6))
            and within_cluster_sum_of_squares(points, labels) <= 0.4 * points.size
        )


@pytest.mark.parametrize("climates", [1, 3])
def test_assigns_one_zone_per_climate_with_fewer_climates_than_zones(spark, climates):
    constant_features = {
        "maxtemp_c": 0.3,
        "mintemp_c": 0.1,
        "avghumidity": 50.0,
        "uv": 0.1,
    }
    cities = (
        {"location_id": f"c{n}", "avgtemp_c": n % climates, **constant_features}
        for n in range(9)
    )
    forecast_df = base(spark, "forecast", *cities)
    assignments = set(
        values(zones.cluster_climate_zones(forecast_df), "mean_temp_c", "zone")
    )
    assert len(assignments) == len({zone for _, zone in assignments}) == climates


def test_bias_correction_reduces_forecast_error(spark, folder):
    rows = estimates.forecast_bias_correction(spark, folder).collect()
    held_out_sql = f"""SELECT location_id, date, temp_c, avg(avgtemp_c) FROM {TEMPERATURES} JOIN base_forecast
        USING (location_id, date) WHERE avgtemp_c NOTNULL AND date >= '{FIRST_HELD_OUT_DAY}' GROUP BY ALL"""
    assert_same_rows(
        [row[:-1] for row in rows],
        connect_duckdb(folder).execute(held_out_sql).fetchall(),
    )
    assert np.isfinite([row.predicted_temp_c for row in rows]).all()
    if len(rows) >= 1000:
        baseline_mse = mean_squared_error(rows, "forecast_temp_c", "observed_temp_c")
        assert (
            mean_squared_error(rows, "predicted_temp_c", "observed_temp_c")
            <= 0.25 * baseline_mse
        )


def test_rain_model_outperforms_forecast_probabilities(spark, folder):
    rows = estimates.rain_probability_model(spark, folder).collect()
    held_out_sql = f"""SELECT location_id, date, o.condition_code > 1006, avg(daily_chance_of_rain) / 100
        FROM {OBSERVATIONS} o JOIN base_forecast USING (location_id, date)
        WHERE o.condition_code IN (1000, 1003, 1006, 1063, 1150, 1186) AND daily_chance_of_rain BETWEEN 0 AND 100
            AND date >= '{FIRST_HELD_OUT_DAY}' GROUP BY ALL"""
    assert_same_rows(
        [row[:-1] for row in rows],
        connect_duckdb(folder).execute(held_out_sql).fetchall(),
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    if len(rows) >= 1000:
        assert mean_squared_error(
            rows, "probability", "rained"
        ) <= 0.8 * mean_squared_error(rows, "stated_chance", "rained")


def test_held_out_observations_do_not_leak_into_predictions(spark, odd_folder):
    location_df, current_df, forecast_df = map(
        Dataset(spark, odd_folder).base, RECORD_KINDS
    )
    is_held_out = F.col("date") >= FIRST_HELD_OUT_DAY
    condition_code = F.col("condition_code")
    perturbed_df = current_df.withColumns(
        {
            "temp_c": F.col("temp_c") + is_held_out.cast("int") * 9,
            "condition_code": F.when(
                is_held_out & (condition_code == 1000), 1063
            ).otherwise(condition_code),
        }
    )

    def collect_predictions(observed_df):
        temperature_df = temperature.correct_forecast_bias(
            location_df, observed_df, forecast_df, FIRST_HELD_OUT_DAY
        )
        rain_df = rain.predict_rain_probabilities(
            observed_df, forecast_df, FIRST_HELD_OUT_DAY
        )
        return (
            temperature_df.drop("observed_temp_c").collect()
            + rain_df.drop("rained").collect()
        )

    assert_same_rows(collect_predictions(perturbed_df), collect_predictions(current_df))


def test_models_fall_back_to_forecast_without_training_data(spark):
    current_df = base(
        spark, "current", {"date": day(5), "temp_c": 9.0, "condition_code": 1000}
    )
    forecast_df = base(
        spark,
        "forecast",
        {"date": day(5), "avgtemp_c": 4.0, "daily_chance_of_rain": 30.0},
    )
    corrected_df = temperature.correct_forecast_bias(
        base(spark, "location"), current_df, forecast_df, day(1)
    )
    assert values(corrected_df, "predicted_temp_c") == [4.0]
    assert values(
        rain.predict_rain_probabilities(current_df, forecast_df, day(1)), "probability"
    ) == [0.3]


def test_detects_injected_anomalies_with_few_false_positives(spark, sample):
    dataset = Dataset(spark, sample)
    valid_df = (
        dataset.staged("forecast")
        .dropna()
        .filter("maxtemp_c - mintemp_c > 5 AND maxwind_kph < 100 AND mintemp_c > 10")
    )
    swaps = (("max", "min"), ("min", "max"))
    # Synthetic anomalies that each pass the single-column rules.
    anomalies = {
        "none": {},
        "swapped": {
            f"{a}temp_{unit}": F.col(f"{b}temp_{unit}")
            for a, b in swaps
            for unit in "cf"
        },
        "wind": {
            "maxwind_kph": F.col("maxwind_kph") + 5,
            "uv": F.lit(None).cast("double"),
        },
        "snow": {"totalsnow_cm": F.lit(60.0)},
    }
    rules = [rule for rule in load_rules("base") if rule.table_name == "base_forecast"]
    candidates_df = valid_df.withColumns(
        {"batch_id": F.lit("out of range"), "totalprecip_mm": F.lit(999.0)}
    )
    for name, overrides in anomalies.items():
        candidates_df = candidates_df.union(
            valid_df.withColumns({**overrides, "batch_id": F.lit(name)})
        )

    flagged = plausibility.find_implausible_rows(
        dataset.base("forecast"), candidates_df, rules
    ).collect()
    total = valid_df.count()
    counts = Counter(row.batch_id for row in flagged)
    assert counts["none"] < 0.003 * total and counts["out of range"] == 0
    assert min(counts["swapped"], counts["wind"], counts["snow"]) > 0.9 * total
    for name, columns in {
        "swapped": anomalies["swapped"],
        "wind": ["maxwind_kph"],
        "snow": ["totalsnow_cm"],
    }.items():
        suspect_counts = Counter(
            tuple(row.suspect_columns) for row in flagged if row.batch_id == name
        )
        assert tuple(columns) in [
            suspect_columns
            for suspect_columns, _ in suspect_counts.most_common(
                2 if name == "wind" else 1
            )
        ]


def test_anomaly_detection_returns_no_rows_for_empty_input(spark, empty_folder):
    assert estimates.implausible_forecast_detection(spark, empty_folder).count() == 0


def detect_implausible_forecasts(spark, folder, history_df, candidates_df):
    history_df.write.parquet(str(folder / "base_forecast.parquet"))
    candidates_df.write.parquet(str(folder / "staged_forecast.parquet"))
    return estimates.implausible_forecast_detection(spark, folder)


def test_detects_anomalies_when_history_has_null_and_constant_columns(
    spark, sample, tmp_path
):
    dataset = Dataset(spark, sample)
    # Inject synthetic missing values and anomalies.
    overrides = {
        "uv": F.lit(None).cast("double"),
        "totalsnow_cm": F.lit(0.0),
        "avgtemp_f": F.when(F.col("avgtemp_c") < 20, F.col("avgtemp_f")),
    }
    staged_df = (
        dataset.staged("forecast").dropna().withColumn("totalsnow_cm", F.lit(0.0))
    )
    valid_df = filter_valid_rows(
        staged_df,
        [rule for rule in load_rules("base") if rule.table_name == "base_forecast"],
    )
    snow_df = valid_df.limit(5).withColumn("totalsnow_cm", F.lit(1.0))
    flagged = detect_implausible_forecasts(
        spark,
        tmp_path,
        dataset.base("forecast").withColumns(overrides),
        valid_df.union(snow_df),
    ).collect()

    assert (
        sum(row.maxtemp_c < row.mintemp_c for row in flagged)
        == valid_df.filter("maxtemp_c < mintemp_c").count()
        > 0
    )
    assert [row.suspect_columns for row in flagged if row.totalsnow_cm] == [
        ["totalsnow_cm"]
    ] * 5
    assert len(flagged) < 0.01 * valid_df.count()


def test_scoring_candidates_raises_on_insufficient_history(spark, sample, tmp_path):
    dataset = Dataset(spark, sample)
    with pytest.raises(ValueError, match="too little history"):
        detect_implausible_forecasts(
            spark,
            tmp_path,
            dataset.base("forecast").limit(100),
            dataset.staged("forecast"),
        )


def test_anomaly_detection_handles_edge_case_forecasts(spark, odd_folder):
    anomaly_scores = values(
        estimates.implausible_forecast_detection(spark, odd_folder), "surprise"
    )
    assert all(
        plausibility.ANOMALY_THRESHOLD < score < np.inf for score in anomaly_scores
    )
