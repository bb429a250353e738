"""Robust per-stratum Mahalanobis distances using the minimum covariance determinant (MCD) estimator.

Each stratum is hash-partitioned into blocks. Within each block, concentration steps (C-steps) search for the subset
of vectors with the smallest covariance determinant (Rousseeuw and Van Driessen, "A fast algorithm for the minimum
covariance determinant estimator"). Spark pools those subsets, then refits on all inliers of the pooled estimate.
This uses every vector while limiting each task to one block at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, ceil, col, pmod, struct, xxhash64

from cinderwind.operators.skew import salted_join
from cinderwind.workspace import materialize, register_pickle_by_value

BLOCK_VECTORS = 4096
SUBSET_SHARE = 0.6

# Heavy contamination inflates the raw estimate so much that a single reweighting still leaves it about 10% too wide.
_REWEIGHTINGS, _REWEIGHTING_LEVEL = 2, 0.975
_STARTS, _FINALISTS = 20, 3


def fit_strata(
    vectors: DataFrame,
    min_stddevs: Sequence[float],
    min_vectors: int,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Fit a ``model`` to the ``vector`` column of each ``stratum`` with at least ``min_vectors`` distinct rows.

    Rows are deduplicated so that duplicates cannot dominate the fit; extra columns can distinguish equal vectors
    of different origin. The squares of ``min_stddevs`` are added to the variances as ridge regularization, so a
    feature that is constant among the inliers cannot make the covariance matrix singular.
    """
    ridge = np.diag(np.square(min_stddevs))
    distinct = materialize(vectors.distinct(), "vectors")
    sizes = distinct.groupBy("stratum").count().filter(col("count") >= min_vectors)
    sized = salted_join(
        distinct, materialize(sizes, "strata"), ["stratum"], distinct.columns
    )
    blocks = sized.withColumn(
        "block", pmod(xxhash64(*distinct.columns), ceil(col("count") / block_vectors))
    )
    register_pickle_by_value()

    def find_subset(block: pa.Table) -> pa.Table:
        points = _to_matrices(block["vector"].combine_chunks(), len(ridge))
        order = np.lexsort(points.T)
        return block.select(["stratum", "vector"]).take(
            order[find_mcd_subset(points[order], ridge)]
        )

    subsets = blocks.groupBy("stratum", "block").applyInArrow(
        find_subset, distinct.select("stratum", "vector").schema
    )
    models = _fit_models(subsets, SUBSET_SHARE, ridge)
    threshold = chi_square_quantile(_REWEIGHTING_LEVEL, len(ridge))
    is_inlier = (
        squared_mahalanobis_distance(col("vector"), col("model"), len(ridge))
        <= threshold
    )
    for _ in range(_REWEIGHTINGS):
        with_models = salted_join(distinct, models, ["stratum"], distinct.columns)
        models = _fit_models(with_models.filter(is_inlier), _REWEIGHTING_LEVEL, ridge)
    return models


def squared_mahalanobis_distance(
    vector: Column, model: Column, n_dimensions: int
) -> Column:
    """Return the squared Mahalanobis distance under a ``fit_strata`` model, or null if the model is null."""
    centred = [vector[i] - model["centre"][i] for i in range(n_dimensions)]
    whitened = (
        sum(
            model["whitener"][row * n_dimensions + i] * centred[i]
            for i in range(row + 1)
        )
        for row in range(n_dimensions)
    )
    return sum(F.pow(value, 2) for value in whitened)


def find_mcd_subset(points: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Return the indices of the ``SUBSET_SHARE`` fraction of points with the smallest covariance determinant found."""
    n_points, n_dimensions = points.shape
    subset_size = math.ceil(SUBSET_SHARE * n_points)
    rng = np.random.default_rng(0)

    def run_c_steps(subset: np.ndarray, max_steps: float) -> tuple[float, np.ndarray]:
        """Repeatedly select the points nearest to the current subset's estimate; the determinant never increases."""
        best_log_det, n_steps = math.inf, 0
        while True:
            centred = points - points[subset].mean(axis=0)
            factor = np.linalg.cholesky(
                centred[subset].T @ centred[subset] / len(subset) + ridge
            )
            log_det = np.log(factor.diagonal()).sum() if n_steps else math.inf
            if n_steps == max_steps or n_steps and log_det > best_log_det - 1e-9:
                return log_det, subset
            whitened = centred @ np.linalg.inv(factor).T
            subset = np.argpartition(
                np.einsum("ij,ij->i", whitened, whitened), subset_size - 1
            )[:subset_size]
            best_log_det, n_steps = log_det, n_steps + 1

    trials = [
        run_c_steps(rng.integers(n_points, size=n_dimensions + 1), 2)
        for _ in range(_STARTS)
    ]
    best_trials = sorted(trials, key=lambda trial: trial[0])[:_FINALISTS]
    return min(
        (run_c_steps(subset, math.inf) for _, subset in best_trials),
        key=lambda trial: trial[0],
    )[1]


def chi_square_quantile(level: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if _chi_square_cdf(middle, dof) < level else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the power series of the incomplete gamma function."""
    shape, half = dof / 2, value / 2
    terms = range(int(2 * half) + 60)
    return math.fsum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in terms
    )


def _fit_models(inliers: DataFrame, fraction: float, ridge: np.ndarray) -> DataFrame:
    """Fit each stratum on the central ``fraction`` of its vectors, correcting for the underestimated covariance."""
    dimensions = range(len(ridge))
    vector = col("vector")
    consistency_factor = fraction / _chi_square_cdf(
        chi_square_quantile(fraction, len(ridge)), len(ridge) + 2
    )
    products = (
        vector[min(i, j)] * vector[max(i, j)] for i in dimensions for j in dimensions
    )
    moments = inliers.groupBy("stratum").agg(
        array(*(avg(vector[i]) for i in dimensions)).alias("centre"),
        array(*map(avg, products)).alias("products"),
    )

    def compute_whiteners(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centre = _to_matrices(batch["centre"], len(ridge))
            covariance = (
                _to_matrices(batch["products"], *ridge.shape)
                - centre[:, :, None] * centre[:, None, :]
            )
            whiteners = np.linalg.inv(
                np.linalg.cholesky(consistency_factor * covariance + ridge)
            )
            yield batch.set_column(
                2, "whitener", pa.array(whiteners.reshape(len(batch), -1).tolist())
            )

    models = moments.mapInArrow(
        compute_whiteners,
        moments.toDF("stratum", "centre", "whitener").schema.toNullable(),
    )
    return materialize(
        models.select("stratum", struct("centre", "whitener").alias("model")),
        "robust-models",
    )


def _to_matrices(list_array: pa.Array, *shape: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, *shape)
