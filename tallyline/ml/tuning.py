"""Hyperparameter tuning on a held-out validation set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, product

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import Classifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, struct

from tallyline.functions.sampling import SEED, uniform_random
from tallyline.ml.metrics import accuracy, rmse
from tallyline.ml.models import fit_pipelines, predict_with_models
from tallyline.ml.preparation import drop_incomplete_rows, cache_training_rows
from tallyline.session import in_parallel, create_summary_df

TRAIN_FRACTION = 0.8
HELD_OUT_COL = "_held_out"

# Limits memory use: every task holds all the models evaluated in its scan.
_MODELS_PER_SCAN = 8

Hyperparameters = Mapping[str, int | float | str]
ModelFamily = tuple[Estimator, Sequence[Hyperparameters]]


@dataclass(frozen=True)
class Trial:
    """A set of hyperparameters and its validation score, which is None if there were too few rows to compute it."""

    setting: Hyperparameters
    score: float | None


@dataclass(frozen=True)
class SearchResult:
    """All trials, the best trial, and a model refitted on all rows with the best hyperparameters."""

    trials: Sequence[Trial]
    best: Trial
    model: PipelineModel


@dataclass(frozen=True)
class GridSearchResult(SearchResult):
    """A search result with total and validation row counts."""

    rows: int
    validation_rows: int


def build_param_grid(**values: Sequence[int | float | str]) -> list[Hyperparameters]:
    """Return the Cartesian product of the parameter values, with the first parameter varying slowest."""
    return [dict(zip(values, combination)) for combination in product(*values.values())]


def select_best_trial(trials: Sequence[Trial], larger_is_better: bool) -> Trial:
    """Return the earliest trial with the best score, or the first trial if none has a score."""
    scored_trials = [trial for trial in trials if trial.score is not None]
    return (max if larger_is_better else min)(
        scored_trials, key=lambda trial: trial.score, default=trials[0]
    )


def is_held_out(key: Column | str | None = None, seed: int = SEED) -> Column:
    """Return a predicate that selects the 20% validation split. Rows with the same ``key`` get the same split.

    Without a key, sampling depends on row position, so the rows must be read directly from stored files.
    """
    return uniform_random(seed, key) >= TRAIN_FRACTION


def grid_search(
    df: DataFrame,
    families: Mapping[str, ModelFamily],
    features: Sequence[str],
    label: str,
    key: str | None = None,
    seed: int = SEED,
) -> dict[str, GridSearchResult]:
    """Search each model family's parameter grid and refit its best candidate on all complete rows.

    Grids use MLlib's parameter names. All candidates share one train/validation split and are fitted in parallel on
    one cached DataFrame. Classifiers are evaluated by accuracy and regressors by RMSE.
    """
    held_out = col(HELD_OUT_COL)
    split_df = drop_incomplete_rows(df, [*features, label]).withColumn(
        HELD_OUT_COL, is_held_out(key, seed)
    )
    candidates = [
        _copy_with_params(est, params)
        for est, grid in families.values()
        for params in grid
    ]
    is_classifier = isinstance(candidates[0], Classifier)
    metric = accuracy if is_classifier else rmse

    with cache_training_rows(split_df, [*features, label, HELD_OUT_COL]) as cached_df:

        def evaluate_batch(batch: Sequence[PipelineModel]) -> Sequence[float | None]:
            scored_df, prediction_cols = predict_with_models(
                batch, cached_df.filter(held_out)
            )
            return scored_df.agg(
                *(metric(col(label), prediction) for prediction in prediction_cols)
            ).first()

        models = fit_pipelines(cached_df.filter(~held_out), candidates, features, label)
        batches = [
            models[start : start + _MODELS_PER_SCAN]
            for start in range(0, len(models), _MODELS_PER_SCAN)
        ]
        scores = chain.from_iterable(
            in_parallel(df.sparkSession, evaluate_batch, batches)
        )
        trials = {
            name: [Trial(params, next(scores)) for params in grid]
            for name, (_, grid) in families.items()
        }
        best = {
            name: select_best_trial(trials[name], larger_is_better=is_classifier)
            for name in families
        }
        best_estimators = [
            _copy_with_params(est, best[name].setting)
            for name, (est, _) in families.items()
        ]
        best_models = fit_pipelines(cached_df, best_estimators, features, label)
        counts = cached_df.agg(count("*"), count_if(held_out)).first()
    return {
        name: GridSearchResult(trials[name], best[name], model, *counts)
        for name, model in zip(families, best_models)
    }


def fit_boosted(
    df: DataFrame, estimator: Estimator, features: Sequence[str], label: str
) -> PipelineModel:
    """Fit a boosted model on all complete rows.

    The number of rounds, at most ``maxIter``, is chosen by early stopping on a 20% validation split.
    """
    with cache_training_rows(df, [*features, label]) as cached_df:
        split_df = cached_df.withColumn(HELD_OUT_COL, is_held_out(struct(*features)))
        validation_count, train_count = split_df.agg(
            count_if(HELD_OUT_COL), count_if(~col(HELD_OUT_COL))
        ).first()
        if validation_count and train_count:
            (model,) = fit_pipelines(
                split_df,
                [estimator.copy().setValidationIndicatorCol(HELD_OUT_COL)],
                features,
                label,
            )
            num_rounds = next(
                stage.getNumTrees for stage in model.stages if stage.hasParam("maxIter")
            )
            estimator = estimator.copy().setMaxIter(num_rounds)
        return fit_pipelines(cached_df, [estimator], features, label)[0]


def tuning_report(spark: SparkSession, result: SearchResult, schema: str) -> DataFrame:
    """Return one row per trial with an ``is_best`` flag.

    ``schema`` lists the hyperparameter columns in order, followed by the score column.
    """
    rows = [
        (*trial.setting.values(), trial.score, trial is result.best)
        for trial in result.trials
    ]
    return create_summary_df(spark, rows, f"{schema}, is_best boolean")


def _copy_with_params(estimator: Estimator, params: Hyperparameters) -> Estimator:
    return estimator.copy(
        {estimator.getParam(name): value for name, value in params.items()}
    )
