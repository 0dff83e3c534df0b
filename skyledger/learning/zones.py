"""Clustering of cities into climate zones using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.runtime import run_in_parallel, materialize

FEATURES = ("mean_temp_c", "mean_range_c", "mean_humidity", "mean_uv")

# A run has converged when no centroid moves farther than this, in standard deviations.
CONVERGENCE_TOLERANCE = 1e-4


def build_climate_features(forecast: DataFrame) -> DataFrame:
    """Return each city's mean temperature, daily range, humidity and UV index, dropping cities that lack any."""
    measures = (
        F.col("avgtemp_c"),
        F.col("maxtemp_c") - F.col("mintemp_c"),
        F.col("avghumidity"),
        F.col("uv"),
    )
    means = (
        F.avg(measure).alias(name)
        for name, measure in zip(FEATURES, measures, strict=True)
    )
    return forecast.groupBy("location_id").agg(*means).dropna()


def cluster_climate_zones(
    forecast: DataFrame, num_zones: int = 6, num_runs: int = 6
) -> DataFrame:
    """Cluster cities on standardised features and return each city's features with its ``zone``.

    K-means can reach a poor local optimum, so it runs to convergence from ``num_runs`` seeds and the
    lowest-cost model is used.
    """
    cities = materialize(build_climate_features(forecast))
    moments = cities.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments, strict=True)
        if stddev and stddev > 1e-12 * abs(mean)
    ]
    if not scaled:
        return cities.withColumn("zone", F.lit(0))
    features_df = cities.withColumn("features", array_to_vector(F.array(*scaled)))

    estimators = (
        KMeans(k=num_zones, seed=seed, tol=CONVERGENCE_TOLERANCE, maxIter=2**31 - 1)
        for seed in range(num_runs)
    )
    models = run_in_parallel(
        forecast.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.setPredictionCol("zone").transform(features_df).drop("features")
