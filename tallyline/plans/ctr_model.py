"""Jobs to train, evaluate and run batch inference with a click-through rate (CTR) model."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, when

from tallyline.functions.sampling import SEED
from tallyline.ml import ctr
from tallyline.ml.linear import search_elastic_nets
from tallyline.ml.metrics import compute_regression_metrics, rmse
from tallyline.ml.models import (
    PREDICTION_COL,
    load_model,
    save_model,
    score,
    predict_with_models,
)
from tallyline.ml.tuning import Hyperparameters, tuning_report
from tallyline.operators.ad_features import AD_KEY, FEATURES, LABEL
from tallyline.plans.training_sets import build_training_sets, union_splits
from tallyline.session import create_summary_df
from tallyline.sources import csv_files, files
from tallyline.sources.tables import ADS_TO_SCORE, CTR_TEST, CTR_TRAIN

logger = logging.getLogger(__name__)


def train_model(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    model_folder: str,
    param_grid: Sequence[Hyperparameters] = ctr.STANDARD_GRID,
) -> DataFrame:
    """Tune the linear model, overwrite any saved model with the best fit, and return one row per trial.

    Only the best model is tested, so the test set does not affect model selection. Incomplete rows are skipped.
    """
    train_df = CTR_TRAIN.read(spark, train_path)
    test_df = CTR_TEST.read(spark, test_path)
    search, best_fit = search_elastic_nets(train_df, FEATURES, LABEL, param_grid)
    save_model(best_fit.model, model_folder)
    test_metrics = compute_regression_metrics(
        score(best_fit.model, test_df), LABEL, best_fit.training.label_mean
    ).first()
    num_skipped = train_df.count() - best_fit.training.count
    logger.info(
        "Skipped %d training rows and %d test rows as incomplete",
        num_skipped,
        test_metrics.skipped_rows,
    )
    best_trial = search.best
    logger.info(
        "Best setting %s: validation RMSE %s, test RMSE %s",
        best_trial.setting,
        best_trial.score,
        test_metrics.rmse,
    )
    if not best_fit.coefficients.any():
        logger.warning(
            "The penalty removed every coefficient, so the model is a constant. Try lighter ones."
        )
    report = tuning_report(
        spark,
        search,
        "max_iter int, reg_param double, l1_ratio double, validation_rmse double",
    )
    return report.withColumns(
        {
            "test_rmse": when(col("is_best"), test_metrics.rmse).cast("double"),
            "train_rows": lit(best_fit.training.count).cast("long"),
            "test_rows": lit(test_metrics.test_rows).cast("long"),
        }
    )


def save_recommended_model(
    spark: SparkSession, train_path: str, model_folder: str
) -> None:
    """Fit and save the linear model with the recommended hyperparameters, without tuning."""
    save_model(
        ctr.fit_recommended(CTR_TRAIN.read(spark, train_path)).model, model_folder
    )


def evaluate_model(
    spark: SparkSession, train_path: str, test_path: str, model_folder: str
) -> DataFrame:
    """Evaluate a saved model on the test set against a baseline that predicts the mean training CTR."""
    mean_ctr = (
        ctr.filter_complete_ads(CTR_TRAIN.read(spark, train_path))
        .agg(avg(LABEL))
        .scalar()
    )
    return compute_regression_metrics(
        score(load_model(model_folder), CTR_TEST.read(spark, test_path)),
        LABEL,
        mean_ctr,
    )


def predict(
    spark: SparkSession, input_path: str, output_folder: str, model_folder: str
) -> DataFrame:
    """Score ads with a saved model, write ``ad_id,prediction`` CSV to a new folder, and return the written rows.

    The input needs no label. Ads with a missing feature are kept, with an empty prediction.
    """
    scored = score(load_model(model_folder), ADS_TO_SCORE.read(spark, input_path))
    return csv_files.round_trip(scored.select("ad_id", PREDICTION_COL), output_folder)


def compare_models(
    spark: SparkSession, train_path: str, test_path: str, model_folder: str
) -> DataFrame:
    """Tune each regressor family, save the model with the lowest validation RMSE, and return one row per family."""
    train_df = CTR_TRAIN.read(spark, train_path)
    test_df = CTR_TEST.read(spark, test_path)
    searches, mean_ctr = ctr.tune_regressors(train_df)
    best_name = min(searches, key=lambda name: (searches[name].best.score, name))
    save_model(searches[best_name].model, model_folder)

    scored, prediction_cols = predict_with_models(
        [search.model for search in searches.values()], ctr.filter_complete_ads(test_df)
    )
    rmse_aggs = (
        rmse(col(LABEL), prediction) for prediction in [*prediction_cols, lit(mean_ctr)]
    )
    *test_rmses, baseline_rmse, test_rows = scored.agg(*rmse_aggs, count("*")).first()
    rows = []
    for (name, search), test_rmse in zip(searches.items(), test_rmses):
        logger.info(
            "Best %s setting %s: validation RMSE %s",
            name,
            search.best.setting,
            search.best.score,
        )
        rows.append(
            (
                name,
                len(search.trials),
                search.best.score,
                test_rmse,
                baseline_rmse,
                test_rows,
                name == best_name,
            )
        )
    return create_summary_df(
        spark,
        rows,
        "model string, candidates int, validation_rmse double, test_rmse double, baseline_rmse double, "
        "test_rows bigint, is_best boolean",
    )


def predict_from_log(spark: SparkSession, log_path: str, work_folder: str) -> DataFrame:
    """Run the end-to-end pipeline: split the log's features, tune a model on ``train``, and score every ad.

    Writes ``train``, ``test``, ``validate``, ``model`` and ``predictions`` under ``work_folder``. Each step reads
    the previous step's output and overwrites its own, so an interrupted run is recovered by rerunning it.
    Returns the written predictions, as plain ratios, with the best regularization parameters.
    """
    splits = build_training_sets(spark, log_path, work_folder, keep_cost_type=True)
    examples = ctr.build_training_examples(splits["train"])
    # The splits were also sampled by ad, so the validation split needs a different seed.
    search, best_fit = search_elastic_nets(
        examples, FEATURES, LABEL, ctr.STANDARD_GRID, key="ad_id", seed=SEED + 1
    )
    model_folder = files.join(work_folder, "model")
    save_model(best_fit.model, model_folder)

    model = load_model(model_folder)
    scored_test = score(model, ctr.build_training_examples(splits["test"]))
    test_metrics = compute_regression_metrics(
        scored_test, LABEL, best_fit.training.label_mean
    ).first()
    logger.info(
        "Best setting %s: test RMSE %s clicks per 100 views, against %s for the mean",
        search.best.setting,
        test_metrics.rmse,
        test_metrics.baseline_rmse,
    )
    predictions = ctr.score_as_ratio(model, union_splits(splits)).select(
        *AD_KEY, LABEL, "split", PREDICTION_COL
    )
    written_df = csv_files.round_trip(
        predictions, files.join(work_folder, "predictions"), replace=True
    )
    best_params = search.best.setting
    return written_df.withColumns(
        {
            "reg_param": lit(best_params["regParam"]),
            "l1_ratio": lit(best_params["elasticNetParam"]),
        }
    )
