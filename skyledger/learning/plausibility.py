"""Multivariate anomaly detection for forecast rows whose values are individually valid but mutually inconsistent.

The means, variances and correlations of the measures are estimated from historical data. A row's anomaly score
(the ``surprise`` column) is its squared Mahalanobis distance minus the sum of its squared z-scores, which measures
how much less likely the values are jointly than independently. Heavy rain is extreme in both millimetres and
inches, so it scores low. A maximum temperature below the minimum, inconsistent wind speeds, or deep snow on a warm
day score high, as does any deviation in a measure that was constant in the history.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.config.rules import Rule
from skyledger.functions.units import UNIT_PAIRS
from skyledger.operators.quality import filter_valid_rows
from skyledger.runtime import materialize, create_empty_df

log = logging.getLogger(__name__)

MEASURES = (
    *(column for pair in UNIT_PAIRS for column in (pair.first, pair.second)),
    "totalsnow_cm",
    "avghumidity",
    "daily_chance_of_rain",
    "daily_chance_of_snow",
    "uv",
)

# Column groups that a single fault can affect: one column, a measure in both units, or swapped max and min.
SUSPECT_COLUMN_GROUPS = (
    *((name,) for name in MEASURES),
    *((pair.first, pair.second) for pair in UNIT_PAIRS),
    ("maxtemp_c", "maxtemp_f", "mintemp_c", "mintemp_f"),
)

# Each additional suspect column must explain this much more of the anomaly score.
SUSPECT_PENALTY = 4.0

# Equivalent to one relationship between measures being off by five standard deviations.
ANOMALY_THRESHOLD = 25.0

# Regularisation, as a fraction of each measure's variance, so that rounding doesn't break exact relationships.
RIDGE = 1e-3

# Score added when a row deviates in a measure that was constant in the history.
OUTLIER_THRESHOLD = 4 * ANOMALY_THRESHOLD

MIN_TRAINING_ROWS = 10 * len(MEASURES)

# The fit has converged when no correlation changes by more than this.
CONVERGENCE_TOLERANCE = RIDGE / 2

# Maps a matrix of measures (NaN for null) to each row's anomaly score and index into SUSPECT_COLUMN_GROUPS.
Scorer = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class Moments(NamedTuple):
    """Means and covariances of the measures. The ``learned`` mask marks those with enough data to be scored."""

    mean: np.ndarray
    covariance: np.ndarray
    learned: np.ndarray


def find_implausible_rows(
    history: DataFrame, candidates: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the ``candidates`` that pass the single-column ``rules`` but are anomalous relative to ``history``.

    Keeps all input columns and adds ``surprise`` (the anomaly score) and ``suspect_columns`` (the columns whose
    removal most improves the fit). Raises ``ValueError`` if there are candidates but too little history.
    """
    candidates = filter_valid_rows(candidates, rules)
    schema = StructType(
        [
            *candidates.schema,
            *StructType.fromDDL("surprise double, suspect_columns array<string>"),
        ]
    )
    if candidates.isEmpty():
        return create_empty_df(candidates.sparkSession, schema)
    scorer = fit(filter_valid_rows(history, rules))

    def flag_anomalies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack(
                [batch[name].to_numpy(zero_copy_only=False) for name in MEASURES]
            )
            scores, suspect_idx = scorer(values.astype(float))
            is_anomaly = scores > ANOMALY_THRESHOLD
            flagged = batch.filter(is_anomaly).append_column(
                "surprise", pa.array(scores[is_anomaly])
            )
            yield flagged.append_column(
                "suspect_columns",
                pa.array(SUSPECT_COLUMN_GROUPS).take(suspect_idx[is_anomaly]),
            )

    return candidates.mapInArrow(flag_anomalies, schema)


def fit(history: DataFrame) -> Scorer:
    """Fit a scorer on all non-null values, then refit without the rows that it flags as anomalous.

    Nulls are handled by expectation maximisation. Measures with fewer than ``MIN_TRAINING_ROWS`` values are
    skipped with a warning. Raises ``ValueError`` if fewer than two measures remain.
    """
    measures_df = materialize(
        history.select(*(F.col(name).cast("double") for name in MEASURES))
    )
    summary = measures_df.agg(
        *(F.array(*map(agg_fn, MEASURES)) for agg_fn in (F.count, F.avg, F.var_pop))
    ).first()
    count, mean, variance = np.nan_to_num(np.array(summary, float))
    moments = Moments(mean, np.diag(variance), count >= MIN_TRAINING_ROWS)
    if moments.learned.sum() < 2:
        raise ValueError(
            f"too little history: two measures must have {MIN_TRAINING_ROWS} values each"
        )
    if not moments.learned.all():
        log.warning(
            "too little history to judge %s",
            ", ".join(np.array(MEASURES)[~moments.learned]),
        )

    scorer = None
    for _ in range(2):
        delta = np.inf
        while delta > CONVERGENCE_TOLERANCE:
            previous = moments
            moments = _refit_moments(measures_df, moments, scorer)
            delta = np.abs(
                _standardise_moments(moments)[2] - _standardise_moments(previous)[2]
            ).max()
        scorer = _build_scorer(moments)
    return scorer


def _standardise_moments(moments: Moments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of the varying measures, their standard deviations (1 for the others), and their correlations."""
    variance = np.diag(moments.covariance)
    is_varying = moments.learned & (variance > 1e-9 * (1 + moments.mean**2))
    stddev = np.sqrt(np.where(is_varying, variance, 1))
    return (
        is_varying,
        stddev,
        moments.covariance
        / np.outer(stddev, stddev)
        * np.outer(is_varying, is_varying),
    )


def _refit_moments(
    measures_df: DataFrame, moments: Moments, scorer: Scorer | None
) -> Moments:
    """Run one EM step over the rows that ``scorer`` accepts, imputing nulls with their conditional expectations."""
    mean, size = moments.mean, len(MEASURES) + 1
    is_varying, stddev, correlation = _standardise_moments(moments)

    def accumulate_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the partition's sufficient statistics: the summed outer products of ``[1, *z_scores]``."""
        products = np.zeros((size, size))
        for batch in batches:
            rows = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            z = np.where(is_varying, (rows - mean) / stddev, 0)[
                scorer(rows)[0] <= ANOMALY_THRESHOLD if scorer else ...
            ]
            patterns = np.isnan(z) @ (1 << np.arange(size - 1))
            for pattern in np.unique(patterns[patterns > 0]):
                row_idx = np.flatnonzero(patterns == pattern)
                is_null = np.isnan(z[row_idx[0]])
                observed_corr = correlation[
                    np.ix_(~is_null, ~is_null)
                ] + RIDGE / 100 * np.eye(size - 1 - is_null.sum())
                slopes = np.linalg.solve(
                    observed_corr, correlation[np.ix_(~is_null, is_null)]
                )
                z[np.ix_(row_idx, is_null)] = z[np.ix_(row_idx, ~is_null)] @ slopes
                residual_cov = (
                    correlation[np.ix_(is_null, is_null)]
                    - correlation[np.ix_(is_null, ~is_null)] @ slopes
                )
                products[1:, 1:][np.ix_(is_null, is_null)] += (
                    len(row_idx) * residual_cov
                )
            terms = np.column_stack([np.ones(len(z)), z])
            products += terms.T @ terms
        yield pa.record_batch(
            [np.arange(products.size), products.ravel()], ["cell", "total"]
        )

    cells = (
        measures_df.mapInArrow(accumulate_stats, "cell long, total double")
        .groupBy("cell")
        .sum("total")
        .collect()
    )
    sums = np.array([total for _, total in sorted(cells)]).reshape(size, size)
    mean_shift = sums[0, 1:] / sums[0, 0]
    second_moments = sums[1:, 1:] / sums[0, 0]
    covariance = (second_moments - np.outer(mean_shift, mean_shift)) * np.outer(
        stddev, stddev
    )
    return Moments(mean + mean_shift * stddev, covariance, moments.learned)


def _build_scorer(moments: Moments) -> Scorer:
    is_varying, stddev, correlation = _standardise_moments(moments)
    mean = moments.mean
    is_constant = moments.learned & ~is_varying
    correlation += RIDGE * np.eye(len(mean))

    def compute_gain(
        names: tuple, columns: np.ndarray, residuals: np.ndarray, precision: np.ndarray
    ) -> np.ndarray:
        """Return the reduction in squared distance from excluding the named measures, minus the per-column penalty."""
        group = np.flatnonzero([MEASURES[column] in names for column in columns])
        subset = residuals[:, group]
        return (subset @ np.linalg.inv(precision[np.ix_(group, group)]) * subset).sum(
            axis=1
        ) - SUSPECT_PENALTY * len(names)

    def score_rows(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        z_scores = (values - mean) / stddev
        scores = np.zeros(len(values))
        suspect_idx = np.zeros(len(values), int)
        is_usable = ~np.isnan(z_scores) & is_varying
        # Each row is scored on its non-null measures only, so group the rows by null pattern.
        patterns = is_usable @ (1 << np.arange(len(mean)))
        for pattern in np.unique(patterns[patterns > 0]):
            rows = np.flatnonzero(patterns == pattern)
            columns = np.flatnonzero(is_usable[rows[0]])
            z, precision = z_scores[np.ix_(rows, columns)], np.linalg.inv(
                correlation[np.ix_(columns, columns)]
            )
            residuals = z @ precision
            scores[rows] = ((residuals - z) * z).sum(axis=1)
            if (is_anomaly := scores[rows] > ANOMALY_THRESHOLD).any():
                gains = [
                    compute_gain(names, columns, residuals[is_anomaly], precision)
                    for names in SUSPECT_COLUMN_GROUPS
                ]
                suspect_idx[rows[is_anomaly]] = np.argmax(gains, axis=0)
        deviates = is_constant & (np.abs(z_scores) > 1e-4 * (1 + np.abs(mean)))
        # SUSPECT_COLUMN_GROUPS starts with the single measures in order, so a measure index is also a group index.
        suspect_idx = np.where(
            deviates.any(axis=1), deviates.argmax(axis=1), suspect_idx
        )
        return (
            np.where(
                deviates.any(axis=1), np.maximum(scores, 0) + OUTLIER_THRESHOLD, scores
            ),
            suspect_idx,
        )

    return score_rows
