"""Linear regression in a single scan of the data, regardless of the size of the hyperparameter grid.

MLlib would scan the table twice per fit and once more per evaluation. Instead, Spark computes the table's
``Moments`` once. MLlib then fits a few synthetic rows with the same moments, which yields the same model as
fitting on the full table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.sampling import SEED
from tallyline.ml.moments import Moments, compute_moments_by_group, compute_moments
from tallyline.ml.preparation import FEATURES_COL, assembler_stage
from tallyline.ml.tuning import (
    SearchResult,
    Hyperparameters,
    Trial,
    select_best_trial,
    is_held_out,
)
from tallyline.session import in_parallel, create_summary_df

# Iteration limit, regularisation strength and L1 ratio for the general-purpose elastic net.
DEFAULT_PARAMS: Hyperparameters = {
    "maxIter": 20,
    "regParam": 0.5,
    "elasticNetParam": 0.75,
}

# Features are collinear up to rounding error if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11

_CENTRING_THRESHOLD_STDDEVS = 1000


@dataclass(frozen=True, eq=False)
class LinearFit:
    """A fitted linear model, its coefficients and intercept in original units, and the training data's moments."""

    model: PipelineModel
    coefficients: np.ndarray
    intercept: float
    training: Moments

    def rmse(self, moments: Moments | None = None) -> float | None:
        """Return the RMSE on the data summarised by ``moments``, defaulting to the training data."""
        return (moments or self.training).rmse(self.coefficients, self.intercept)

    def r2(self) -> float | None:
        """Return the coefficient of determination (R-squared) on the training data."""
        return self.training.r2(self.coefficients, self.intercept)


def fit_linear_regression(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    params: Hyperparameters = DEFAULT_PARAMS,
) -> LinearFit:
    """Fit an elastic net on the complete rows of ``df``. ``params`` uses MLlib's parameter names."""
    return fit_elastic_nets(
        df.sparkSession, compute_moments(df, features, label), [params]
    )[0]


def fit_elastic_nets(
    spark: SparkSession, moments: Moments, param_grid: Sequence[Hyperparameters]
) -> list[LinearFit]:
    """Fit one elastic net per entry in ``param_grid`` from ``moments``, without rescanning the training data."""
    if not moments.count:
        raise ValueError(f"no complete rows to learn {moments.label} from")
    schema = ", ".join(
        f"`{name}` double" for name in (*moments.features, moments.label)
    )
    synthetic_df = create_summary_df(spark, _synthesise_rows(moments), schema)
    preprocessor = Pipeline(stages=_build_preprocessing_stages(moments)).fit(
        synthetic_df
    )
    prepared_df = preprocessor.transform(synthetic_df).coalesce(1)
    vector_col = preprocessor.stages[-1].getOutputCol()

    def fit(params: Hyperparameters) -> LinearFit:
        model = LinearRegression(
            featuresCol=vector_col, labelCol=moments.label, **params
        ).fit(prepared_df)
        coefficients = model.coefficients.toArray()
        return LinearFit(
            PipelineModel([*preprocessor.stages, model]),
            coefficients,
            moments.intercept(coefficients),
            moments,
        )

    return in_parallel(spark, fit, param_grid)


def search_elastic_nets(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    param_grid: Sequence[Hyperparameters],
    key: str | None = None,
    seed: int = SEED,
) -> tuple[SearchResult, LinearFit]:
    """Grid-search on a random 80/20 split, then refit the model with the lowest validation RMSE on all rows.

    If ``key`` is given, rows that share a key stay in the same split. Returns the search result and the refitted model.
    """
    spark = df.sparkSession
    empty_moments = Moments.empty(features, label)
    moments_by_split = compute_moments_by_group(
        df, features, label, is_held_out(key, seed)
    )
    train_moments = moments_by_split.get(False, empty_moments)
    validation_moments = moments_by_split.get(True, empty_moments)
    fits = fit_elastic_nets(spark, train_moments, param_grid)
    trials = [
        Trial(params, fit.rmse(validation_moments))
        for params, fit in zip(param_grid, fits)
    ]
    best_trial = select_best_trial(trials, larger_is_better=False)
    (best_fit,) = fit_elastic_nets(
        spark, train_moments + validation_moments, [best_trial.setting]
    )
    return SearchResult(trials, best_trial, best_fit.model), best_fit


def coefficient_report(spark: SparkSession, fit: LinearFit) -> DataFrame:
    """Return one row per ``term`` with its coefficient and the training metrics. The intercept is at ``position`` 0."""
    terms = zip(
        ("intercept", *fit.training.features), (fit.intercept, *fit.coefficients)
    )
    train_metrics = (fit.training.count, fit.rmse(), fit.r2())
    return create_summary_df(
        spark,
        [(position, *term, *train_metrics) for position, term in enumerate(terms)],
        "position int, term string, coefficient double, train_rows bigint, rmse double, r2 double",
    )


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Fit ordinary least squares; return one row of ``rows``, ``intercept``, feature coefficients, ``rmse`` and ``r2``.

    If there is no unique solution, every column except ``rows`` is null.
    """
    moments = compute_moments(df, features, label)
    result_cols = ["intercept", *features, "rmse", "r2"]
    schema = ", ".join(["rows bigint", *(f"`{name}` double" for name in result_cols)])
    if (
        np.linalg.eigvalsh(moments.correlation[:-1, :-1]).min()
        < _COLLINEARITY_TOLERANCE
    ):
        return create_summary_df(
            df.sparkSession, [(moments.count, *[None] * len(result_cols))], schema
        )
    coefficients = np.linalg.solve(
        moments.covariance[:-1, :-1], moments.covariance[:-1, -1]
    )
    intercept = moments.intercept(coefficients)
    row = (
        moments.count,
        intercept,
        *coefficients,
        moments.rmse(coefficients, intercept),
        moments.r2(coefficients, intercept),
    )
    return create_summary_df(df.sparkSession, [row], schema)


def _build_preprocessing_stages(
    moments: Moments,
) -> list[VectorAssembler | StandardScaler]:
    """Build the assembler stage, adding centring if a feature's mean is so large that MLlib would lose its variance."""
    stages = [assembler_stage(moments.features)]
    stddev = moments.deviation[:-1]
    if np.any(
        (stddev > 0)
        & (np.abs(moments.mean[:-1]) > _CENTRING_THRESHOLD_STDDEVS * stddev)
    ):
        stages.append(
            StandardScaler(
                withMean=True,
                withStd=False,
                inputCol=FEATURES_COL,
                outputCol=f"centred_{FEATURES_COL}",
            )
        )
    return stages


def _synthesise_rows(moments: Moments) -> np.ndarray:
    """Generate rows with the given means and covariances: one on each side of the mean along each principal axis."""
    eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
    offsets = (
        eigenvectors * np.sqrt(len(eigenvectors) * eigenvalues.clip(min=0))
    ).T * moments.deviation
    # Set constant features to 0, since rounding error could give any other constant a non-zero variance.
    centre = np.append(
        np.where(moments.deviation[:-1] > 0, moments.mean[:-1], 0.0), moments.label_mean
    )
    return np.vstack([centre + offsets, centre - offsets])
