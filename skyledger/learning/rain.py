"""Calibration of the forecast chance of rain using isotonic regression."""

from datetime import date

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.verification import (
    get_rain_outcomes,
    filter_valid_rain_chances,
)
from skyledger.functions.clock import date_literal
from skyledger.runtime import materialize
from skyledger.schemas import CITY_DATE_KEY

# Pseudo-count that smooths each observed rain rate toward its forecast chance, which stabilises sparse bins.
PRIOR_EXAMPLES = 2


def predict_rain_probabilities(
    current: DataFrame, forecast: DataFrame, test_from: date
) -> DataFrame:
    """Fit a calibration curve on the days before ``test_from`` and predict rain probabilities for the rest.

    The curve is only constrained to be non-decreasing. It is fitted to one weighted point per whole
    percent, so training needs just one aggregation over the history.
    """
    mean_chance = F.avg("daily_chance_of_rain") / 100
    chances_df = (
        filter_valid_rain_chances(forecast)
        .groupBy(*CITY_DATE_KEY)
        .agg(mean_chance.alias("stated_chance"))
    )
    examples = get_rain_outcomes(current).join(chances_df, list(CITY_DATE_KEY))
    is_train = F.col("date") < date_literal(test_from)

    weight = F.count("*") + PRIOR_EXAMPLES
    rain_rate = (
        F.count_if("rained") + PRIOR_EXAMPLES * F.col("stated_chance")
    ) / weight
    calibration_df = materialize(
        examples.filter(is_train)
        .withColumn("stated_chance", F.rint(F.col("stated_chance") * 100) / 100)
        .groupBy("stated_chance")
        .agg(rain_rate.alias("label"), weight.alias("weight"))
    )
    if calibration_df.isEmpty():
        return examples.filter(~is_train).withColumn(
            "probability", F.col("stated_chance")
        )
    regression = IsotonicRegression(
        featuresCol="stated_chance", weightCol="weight", predictionCol="probability"
    )
    return regression.fit(calibration_df).transform(examples.filter(~is_train))
