"""Training, evaluation and scoring queries for click-through rate (CTR) models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyline.ml import ctr, learners
from tallyline.ml.linear import coefficient_report
from tallyline.ml.metrics import compute_calibration
from tallyline.ml.models import PREDICTION_COL, score
from tallyline.operators.ad_features import AD_KEY, LABEL, build_ad_features
from tallyline.plans import ctr_model
from tallyline.plans.daily_retrain import retrain_daily
from tallyline.sources.files import scratch_folder
from tallyline.sources.tables import AD_EVENTS, CTR_TEST, CTR_TRAIN
from tallyline.streaming.scoring import CtrScoring


def train_ctr_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the linear model over 27 hyperparameter combinations, save the best, and return the error for each."""
    return ctr_model.train_model(
        spark, *_get_train_test_paths(data_dir), scratch_folder(spark, "ctr-model")
    )


def evaluate_ctr_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved recommended model's test error with a baseline that predicts the mean."""
    return ctr_model.evaluate_model(
        spark, *_get_train_test_paths(data_dir), _train_and_save_model(spark, data_dir)
    )


def predict_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with the saved recommended model and return the predictions written to CSV."""
    output_folder = scratch_folder(spark, "ctr-predictions")
    return ctr_model.predict(
        spark,
        CTR_TEST.path_in(data_dir),
        output_folder,
        _train_and_save_model(spark, data_dir),
    )


def stream_predict_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set as a stream with the saved recommended model and return the predictions appended to CSV."""
    job = CtrScoring(
        spark,
        scratch_folder(spark, "ctr-scoring"),
        _train_and_save_model(spark, data_dir),
    )
    return job.backfill(data_dir)


def events_to_ctr_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: build feature sets from the ad log, tune a model and write predictions."""
    return ctr_model.predict_from_log(
        spark, AD_EVENTS.path_in(data_dir), scratch_folder(spark, "ctr-chain")
    )


def ctr_daily_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain after each day in the ad log and return the champion/challenger comparisons."""
    return retrain_daily(
        AD_EVENTS.load(spark, data_dir), scratch_folder(spark, "ctr-retraining")
    )


def fit_ctr_recommended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear model with the recommended hyperparameters and return its coefficients and training metrics."""
    return coefficient_report(
        spark, ctr.fit_recommended(CTR_TRAIN.load(spark, data_dir))
    ).drop("position")


def score_logged_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ad in the log with the recommended model and return predicted and observed CTR."""
    model = ctr.fit_recommended(CTR_TRAIN.load(spark, data_dir)).model
    scored = ctr.score_as_ratio(
        model, build_ad_features(AD_EVENTS.load(spark, data_dir))
    )
    return scored.select(*AD_KEY, PREDICTION_COL, col(LABEL).alias("observed_ctr"))


def ctr_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recommended model's predicted CTR with observed CTR per prediction decile on the test set."""
    train, test = _load_train_test(spark, data_dir)
    return compute_calibration(score(ctr.fit_recommended(train).model, test), LABEL)


def ctr_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's training and test errors along the regularisation path."""
    return ctr.evaluate_regularisation_path(*_load_train_test(spark, data_dir))


def ctr_tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict CTR for the test set with a decision tree."""
    return ctr.predict_holdout(
        *_load_train_test(spark, data_dir), learners.tree_regressor()
    )


def ctr_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict CTR for the test set with a random forest."""
    return ctr.predict_holdout(
        *_load_train_test(spark, data_dir), learners.forest_regressor()
    )


def ctr_boosted_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict CTR for the test set with gradient-boosted trees."""
    return ctr.predict_boosted(*_load_train_test(spark, data_dir))


def ctr_boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each test ad's CTR exceeds the training median, using gradient-boosted trees."""
    return ctr.predict_above_median(*_load_train_test(spark, data_dir))


def compare_ctr_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune linear, tree, forest and boosted models, save the best, and return their errors."""
    return ctr_model.compare_models(
        spark, *_get_train_test_paths(data_dir), scratch_folder(spark, "ctr-model")
    )


def _get_train_test_paths(data_dir: str) -> tuple[str, str]:
    return CTR_TRAIN.path_in(data_dir), CTR_TEST.path_in(data_dir)


def _load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return CTR_TRAIN.load(spark, data_dir), CTR_TEST.load(spark, data_dir)


def _train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    model_folder = scratch_folder(spark, "ctr-model")
    ctr_model.save_recommended_model(spark, CTR_TRAIN.path_in(data_dir), model_folder)
    return model_folder
