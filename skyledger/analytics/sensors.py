"""Temporal and spatial anomaly detection for observed temperatures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.inputs import places, get_observed_temperatures
from skyledger.functions.numbers import snap_to_zero
from skyledger.functions.weather import is_true
from skyledger.operators.joins import join_lookup, join_many_to_many, union_by_name
from skyledger.operators.series import find_streaks, with_exponential_mean
from skyledger.operators.vicinity import AXES, SpatialIndex, build_spatial_index
from skyledger.runtime import materialize
from skyledger.schemas import CITY_DATE_KEY


def detect_stuck_sensors(current: DataFrame, min_days: int = 4) -> DataFrame:
    """Find streaks of consecutive days on which a city reported an identical temperature."""
    streaks = find_streaks(
        get_observed_temperatures(current), min_days, same=["temp_c"]
    )
    return streaks.select("location_id", "start_date", "end_date", "days", "temp_c")


def compute_rolling_z_scores(
    current: DataFrame, baseline_days: int = 14, min_days: int = 7
) -> DataFrame:
    """Compute temperature z-scores against each city's preceding days; null if the baseline is too small or constant."""
    window = (
        Window.partitionBy("location_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    count = F.count("temp_c").over(window)
    mean = F.avg("temp_c").over(window)
    # Spark's running variance is exactly zero for equal values, so the division returns null.
    z_score = F.try_divide(F.col("temp_c") - F.col("mean"), "deviation")
    rolling_stats = get_observed_temperatures(current).withColumns(
        {
            "baseline_days": count.cast("int"),
            "mean": mean,
            "deviation": F.stddev_samp("temp_c").over(window),
        }
    )
    return rolling_stats.select(
        *CITY_DATE_KEY,
        "temp_c",
        "baseline_days",
        snap_to_zero(F.col("mean")).alias("baseline_mean_c"),
        F.when(F.col("baseline_days") >= min_days, snap_to_zero(z_score)).alias(
            "z_score"
        ),
    )


def smooth_temperatures(current: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Add each city's exponential moving average temperature, where ``alpha`` is the weight of the latest value."""
    smoothed = with_exponential_mean(
        get_observed_temperatures(current), "location_id", "temp_c", alpha, "smoothed_c"
    )
    return smoothed.withColumn("smoothed_c", snap_to_zero(F.col("smoothed_c")))


def compare_with_neighbours(
    current: DataFrame,
    location: DataFrame,
    radius_km: float = 50,
    min_neighbours: int = 3,
    tolerance_c: float = 8,
) -> DataFrame:
    """Compare each temperature with the exact median of the other cities within ``radius_km`` on the same date.

    Cities with the same neighbourhood share one temperature histogram, which includes their own readings. Excluding
    one value shifts the median by at most one rank, so three middle values cover every leave-one-out median.
    """
    spatial_index = build_spatial_index(
        places(location, ["latitude", "longitude"]), radius_km
    )
    neighbourhoods = materialize(_assign_neighbourhood_ids(spatial_index.reach))
    cities = join_lookup(spatial_index.places, neighbourhoods, ["site"])
    readings = materialize(
        get_observed_temperatures(current).join(cities, "location_id")
    )

    probes = spatial_index.reach.join(
        neighbourhoods.filter("site = surroundings"), "site"
    )
    candidates = _get_median_candidates(
        _build_neighbourhood_histograms(probes, readings, spatial_index),
        ["surroundings", "date"],
    )

    medians = join_lookup(readings, candidates, ["surroundings", "date"]).select(
        *CITY_DATE_KEY,
        "temp_c",
        (F.col("total") - 1).alias("neighbours"),
        _leave_one_out_median().alias("median_temp_c"),
    )
    deviation = F.round(F.abs(F.col("temp_c") - F.col("median_temp_c")), 6)
    return medians.withColumn(
        "suspect",
        is_true((F.col("neighbours") >= min_neighbours) & (deviation > tolerance_c)),
    )


def _assign_neighbourhood_ids(coverage: DataFrame) -> DataFrame:
    """Map sites that fully cover the same cells to their lowest site id; sites with partial cells map to themselves."""
    # The grid geometry bounds the number of cells within the radius, so collect_list is safe.
    cells = F.sort_array(F.collect_list("cell"))
    coverage_key = F.struct(
        cells.alias("cells"),
        F.when(~F.bool_and("whole"), F.col("site")).alias("only_for"),
    )
    sites = coverage.groupBy("site").agg(coverage_key.alias("outlook"))
    neighbourhood_ids = sites.groupBy("outlook").agg(
        F.min("site").alias("surroundings")
    )
    return join_lookup(sites, neighbourhood_ids, ["outlook"]).drop("outlook")


def _build_neighbourhood_histograms(
    probes: DataFrame, readings: DataFrame, spatial_index: SpatialIndex
) -> DataFrame:
    """Count the occurrences of each temperature per neighbourhood and date.

    Cells fully within the radius contribute pre-aggregated counts. For partially covered cells, site distances are
    checked once and reused for all dates.
    """
    sites = readings.select("cell", "site", *AXES).distinct()
    boundary_pairs = join_many_to_many(
        probes.filter("NOT whole").drop("site"), sites, ["cell"]
    )
    matches_by_key = {
        "cell": probes.filter("whole").select("surroundings", "cell"),
        "site": materialize(
            boundary_pairs.filter(spatial_index.in_reach()).select(
                "surroundings", "site"
            )
        ),
    }
    partial_counts = union_by_name(
        join_many_to_many(
            matches, readings.groupBy(join_key, "date", "temp_c").count(), [join_key]
        )
        for join_key, matches in matches_by_key.items()
    )
    return partial_counts.groupBy("surroundings", "date", "temp_c").agg(
        F.sum("count").alias("count")
    )


def _get_median_candidates(histograms: DataFrame, keys: list[str]) -> DataFrame:
    """Return each key's ``total`` count and ``lower``, ``middle``, ``upper`` values at ranks total div 2 + (0, 1, 2)."""
    window = Window.partitionBy(*keys).orderBy("temp_c")
    ranked = histograms.withColumns(
        {
            "last_place": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    return ranked.groupBy(*keys, "total").agg(
        *(
            F.min(
                F.when(
                    F.col("last_place") >= F.expr("total div 2") + offset,
                    F.col("temp_c"),
                )
            ).alias(name)
            for offset, name in enumerate(("lower", "middle", "upper"))
        )
    )


def _leave_one_out_median() -> Column:
    own_temp, lower, middle, upper, total = map(
        F.col, ("temp_c", "lower", "middle", "upper", "total")
    )
    # Excluding the city's own reading shifts every subsequent value down by one rank.
    median_low = F.when(own_temp <= lower, middle).otherwise(lower)
    median_high = F.when(own_temp <= middle, upper).otherwise(middle)
    return F.when(total % 2 == 0, median_low).when(
        total > 1, (median_low + median_high) / 2
    )
