"""A Markov chain of weather conditions per country."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.inputs import observations, join_location
from skyledger.functions.weather import KNOWN_CODES


def condition_outlook(
    current: DataFrame, location: DataFrame, horizon_days: int = 7
) -> DataFrame:
    """Return each country's condition transition probabilities for 1 to ``horizon_days`` days ahead."""
    transition_matrix = F.col("one_day")
    matrix_powers = F.aggregate(
        F.array_repeat(F.lit(0), horizon_days - 1),
        F.array(transition_matrix),
        lambda acc, _: F.concat(
            acc, F.array(_multiply_matrices(F.element_at(acc, -1), transition_matrix))
        ),
    )
    codes = F.lit(list(KNOWN_CODES))
    return (
        _build_transition_matrices(current, location)
        .select("country", F.posexplode(matrix_powers).alias("day", "matrix"))
        .select("country", "day", F.posexplode("matrix").alias("origin", "chances"))
        .select(
            "country",
            "day",
            "origin",
            F.posexplode("chances").alias("target", "probability"),
        )
        .select(
            "country",
            codes[F.col("origin")].alias("from_code"),
            codes[F.col("target")].alias("to_code"),
            (F.col("day") + 1).alias("days_ahead"),
            "probability",
        )
    )


def _build_transition_matrices(current: DataFrame, location: DataFrame) -> DataFrame:
    """Build each country's ``one_day`` transition matrix. States with no outgoing transitions are absorbing."""
    observed = observations(current, ["condition_code"]).filter(
        F.col("condition_code").isin(*KNOWN_CODES)
    )
    window = Window.partitionBy("location_id").orderBy("date")
    transitions = observed.select(
        "location_id",
        F.col("condition_code").alias("origin"),
        F.lead("condition_code").over(window).alias("target"),
        F.datediff(F.lead("date").over(window), "date").alias("days"),
    ).filter("days = 1")
    with_country = join_location(transitions, location, ["country"]).filter(
        F.isnotnull("country")
    )
    counts = with_country.groupBy("country", "origin", "target").count()
    # At most one entry per pair of known codes.
    count_maps = counts.groupBy("country").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.array("origin", "target"), "count"))
        ).alias("tally")
    )
    codes = F.lit(list(KNOWN_CODES))

    def build_row(src: Column) -> Column:
        def get_count(dst: Column) -> Column:
            return F.coalesce(F.col("tally")[F.array(src, dst)], F.lit(0))

        total = _array_sum(F.transform(codes, get_count))
        return F.transform(
            codes,
            lambda dst: F.coalesce(
                F.try_divide(get_count(dst), total), (dst == src).cast("double")
            ),
        )

    return count_maps.select(
        "country",
        F.transform(codes, build_row).cast("array<array<double>>").alias("one_day"),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _multiply_matrices(left: Column, right: Column) -> Column:
    """Multiply two square matrices stored as arrays of rows."""
    return F.transform(
        left,
        lambda row: F.transform(
            row,
            lambda _, j: _array_sum(
                F.zip_with(row, right, lambda x, right_row: x * right_row[j])
            ),
        ),
    )
