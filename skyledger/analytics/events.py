"""Heat and storm event analysis: duration, regional distribution and spatial extent."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.inputs import (
    get_daily_highs,
    drop_null_dates,
    places,
    join_location,
)
from skyledger.functions.clock import week_start
from skyledger.functions.weather import THRESHOLDS, Thresholds, is_true
from skyledger.operators.components import connected_components
from skyledger.operators.joins import join_lookup, join_many_to_many
from skyledger.operators.series import find_streaks
from skyledger.operators.vicinity import AXES, SpatialIndex, build_spatial_index
from skyledger.runtime import materialize
from skyledger.schemas import CITY_DATE_KEY


def detect_heat_waves(
    forecast: DataFrame, min_days: int = 3, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Find each city's streaks of consecutive hot days, with the peak temperature and the first date it occurred."""
    return find_streaks(
        get_daily_highs(forecast.filter(thresholds.heat())),
        min_days,
        peak_temp_c=F.max("maxtemp_c"),
        peak_date=F.min_by("date", F.struct(-F.col("maxtemp_c"), "date")),
    )


def build_alert_rollup(
    forecast: DataFrame, location: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Roll up weekly counts of city-days, heat days, storm days and alerted cities by region, country and overall."""
    daily_flags = (
        drop_null_dates(forecast)
        .groupBy(*CITY_DATE_KEY)
        .agg(
            F.bool_or(thresholds.heat()).alias("heat"),
            F.bool_or(thresholds.storm()).alias("storm"),
        )
    )
    # Each city belongs to one region, so pre-aggregating by city and week makes the distinct city count additive.
    weekly_counts = daily_flags.groupBy(
        "location_id", week_start("date").alias("week")
    ).agg(
        F.count("*").alias("city_days"),
        F.count_if("heat").alias("heat_days"),
        F.count_if("storm").alias("storm_days"),
        is_true(F.bool_or(F.col("heat") | F.col("storm")))
        .cast("long")
        .alias("alerted_locations"),
    )
    level = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("region") == 1, "country")
        .otherwise("region")
    )
    count_cols = ("city_days", "heat_days", "storm_days", "alerted_locations")
    grouping_sets = [["week", "country", "region"], ["week", "country"], ["week"]]
    return (
        join_location(weekly_counts, location, ["country", "region"])
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in count_cols))
        .select("week", "level", "country", "region", *count_cols)
    )


def rank_hottest_cities(
    forecast: DataFrame, location: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` hottest cities per country and date.

    Spark also applies the rank limit before the shuffle, so a large country doesn't cause a skewed task.
    """
    highs = join_location(get_daily_highs(forecast), location, ["country"]).filter(
        F.col("country").isNotNull()
    )
    window = Window.partitionBy("country", "date").orderBy(
        F.desc("maxtemp_c"), "location_id"
    )
    ranked = highs.select(
        "country",
        "date",
        F.row_number().over(window).alias("position"),
        "location_id",
        "maxtemp_c",
    )
    return ranked.filter(F.col("position") <= top_n)


def storm_systems(
    forecast: DataFrame,
    location: DataFrame,
    radius_km: float = 50,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Cluster storm days into systems, linking consecutive dates in one city and nearby cities on the same date.

    Storm days in the same grid cell and date are always connected, and a cell's consecutive dates are connected if
    any city has a storm on both. These *episodes* are found by aggregation. Connected components only runs on
    edges between episodes in different cells, so the graph size is bounded by the number of cells and dates.
    """
    spatial_index = build_spatial_index(
        places(location, ["latitude", "longitude"]), radius_km
    )
    storm_days = (
        drop_null_dates(forecast)
        .filter(thresholds.storm())
        .select(*CITY_DATE_KEY)
        .distinct()
    )
    days = materialize(
        _assign_episode_ids(
            storm_days.join(spatial_index.places, "location_id", "left")
        )
    )

    labelled = join_lookup(
        days,
        connected_components(_build_episode_edges(days, spatial_index)),
        ["node"],
        "left",
    )
    city_stats = labelled.groupBy(
        F.coalesce("component", "node").alias("system"), "location_id"
    ).agg(
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        F.count("*").alias("days"),
    )
    systems = city_stats.groupBy("system").agg(
        F.min("first").alias("start_date"),
        F.min_by("location_id", F.struct("first", "location_id")).alias(
            "first_location_id"
        ),
        F.max("last").alias("end_date"),
        F.sum("days").alias("storm_days"),
        F.count("*").alias("locations"),
    )
    return systems.drop("system")


def _assign_episode_ids(storm_days: DataFrame) -> DataFrame:
    """Add each storm day's episode id as ``node``. A city without coordinates is treated as its own cell."""
    prev_date = F.lag("date").over(Window.partitionBy("location_id").orderBy("date"))
    days = storm_days.withColumns(
        {
            "ground": F.struct(
                "cell", F.when(F.isnull("cell"), F.col("location_id")).alias("city")
            ),
            "goes_on": is_true(F.datediff("date", prev_date) == 1),
        }
    )
    cell_days = days.groupBy("ground", "date").agg(
        F.bool_or("goes_on").alias("goes_on")
    )
    episode_start = F.max(F.when(~F.col("goes_on"), F.col("date"))).over(
        Window.partitionBy("ground").orderBy("date")
    )
    episode_id = F.struct("ground.cell", "ground.city", episode_start.alias("began"))
    episodes = cell_days.select("ground", "date", episode_id.alias("node"))
    return join_lookup(days, episodes, ["ground", "date"]).drop("ground", "goes_on")


def _build_episode_edges(days: DataFrame, spatial_index: SpatialIndex) -> DataFrame:
    """Return edges (``a``, ``b``) between episodes in different cells with same-day storm sites within the radius.

    A cell fully within a site's radius needs no distance check. Distances are only computed for episode pairs
    not already linked that way, and dense cells are split into tiles for that join.
    """
    sites = materialize(
        days.filter(F.isnotnull("cell"))
        .select("site", "cell", "date", "node", *AXES)
        .distinct()
    )
    episodes = sites.select("cell", "date", F.col("node").alias("b")).distinct()
    probes = sites.select("site", "date", F.col("node").alias("a")).join(
        spatial_index.reach, "site"
    )
    probes = materialize(
        join_lookup(
            probes.filter(F.col("a.cell") < F.col("cell")), episodes, ["cell", "date"]
        )
    )

    confirmed_edges = probes.filter("whole").select("a", "b").distinct()
    candidate_edges = join_lookup(
        probes.filter("NOT whole"), confirmed_edges, ["a", "b"], "left_anti"
    )
    site_pairs = join_many_to_many(
        candidate_edges, sites.select("cell", "date", *AXES), ["cell", "date"]
    )
    return confirmed_edges.union(
        site_pairs.filter(spatial_index.in_reach()).select("a", "b")
    )
