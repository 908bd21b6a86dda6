"""Click-through rate (CTR) models, with their training data preparation and hyperparameter grids.

Labelled files express CTR as clicks per 100 views, while CTR computed from the log is a plain ratio.
The regularisation strengths below are scaled for the former. On ratios they would shrink every coefficient to zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyline.ml import learners
from tallyline.ml.linear import (
    LinearFit,
    fit_elastic_nets,
    fit_linear_regression,
    search_elastic_nets,
)
from tallyline.ml.models import PREDICTION_COL, fit_pipeline, score
from tallyline.ml.moments import compute_moments
from tallyline.ml.preparation import drop_incomplete_rows
from tallyline.ml.tuning import (
    SearchResult,
    Hyperparameters,
    fit_boosted,
    build_param_grid,
    grid_search,
)
from tallyline.operators.ad_features import FEATURES, LABEL
from tallyline.operators.quantiles import compute_mean_and_quantile
from tallyline.session import in_parallel, create_summary_df

VIEWS_PER_LABEL_UNIT = 100

# The recommended elastic-net hyperparameters for this model, and a search grid centred on them.
RECOMMENDED_PARAMS: Hyperparameters = {
    "maxIter": 40,
    "regParam": 0.4,
    "elasticNetParam": 0.8,
}
STANDARD_GRID = build_param_grid(
    maxIter=[30, 40, 50], regParam=[0.3, 0.4, 0.5], elasticNetParam=[0.7, 0.8, 0.9]
)

# Extends the standard grid with regularisation weak enough for labels expressed as plain ratios.
WIDE_GRID = STANDARD_GRID + build_param_grid(
    maxIter=[100],
    regParam=[1e-6, 1e-5, 1e-4, 1e-3, 0.01, 0.1],
    elasticNetParam=[0.2, 0.8],
)

PATH_PENALTIES = (0.001, 0.01, 0.1, 0.3, 0.4, 0.5, 3.0)
_CONVERGENCE_PARAMS: Hyperparameters = {"maxIter": 1000, "tol": 1e-10}


def filter_complete_ads(ads_df: DataFrame) -> DataFrame:
    """Drop ads with a null or NaN feature or label, which cannot be used for training or testing."""
    return drop_incomplete_rows(ads_df, [*FEATURES, LABEL])


def build_training_examples(features_df: DataFrame) -> DataFrame:
    """Build training examples from log features: drop rates above 1 and rescale the rest to clicks per 100 views."""
    return features_df.filter(col(LABEL) <= 1).withColumn(
        LABEL, col(LABEL) * VIEWS_PER_LABEL_UNIT
    )


def score_as_ratio(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Score log features, rescaling ``prediction`` to a plain ratio to match the observed CTR."""
    return score(model, features_df).withColumn(
        PREDICTION_COL, col(PREDICTION_COL) / VIEWS_PER_LABEL_UNIT
    )


def fit_recommended(train_df: DataFrame) -> LinearFit:
    """Fit the linear model with the recommended hyperparameters."""
    return fit_linear_regression(train_df, FEATURES, LABEL, RECOMMENDED_PARAMS)


def evaluate_regularisation_path(
    train_df: DataFrame, test_df: DataFrame, penalties: Sequence[float] = PATH_PENALTIES
) -> DataFrame:
    """Compute the linear model's training and test RMSE at each penalty, scanning each table once."""
    spark = train_df.sparkSession
    train_moments, test_moments = in_parallel(
        spark, lambda df: compute_moments(df, FEATURES, LABEL), [train_df, test_df]
    )
    param_grid = [
        {**RECOMMENDED_PARAMS, **_CONVERGENCE_PARAMS, "regParam": penalty}
        for penalty in penalties
    ]
    fits = fit_elastic_nets(spark, train_moments, param_grid)
    rows = [
        (penalty, fit.rmse(), fit.rmse(test_moments))
        for penalty, fit in zip(penalties, fits)
    ]
    return create_summary_df(
        spark, rows, "reg_param double, train_rmse double, test_rmse double"
    )


def predict_holdout(
    train_df: DataFrame, test_df: DataFrame, estimator: Estimator
) -> DataFrame:
    """Fit a regressor on ``train_df`` and return the observed and predicted CTR for each complete test ad."""
    return score(
        fit_pipeline(train_df, estimator, FEATURES, LABEL), filter_complete_ads(test_df)
    ).select("ad_id", LABEL, PREDICTION_COL)


def predict_boosted(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Predict as in ``predict_holdout`` with boosted trees, choosing the number of rounds by validation error."""
    model = fit_boosted(train_df, learners.boosted_regressor(), FEATURES, LABEL)
    return score(model, filter_complete_ads(test_df)).select(
        "ad_id", LABEL, PREDICTION_COL
    )


def predict_above_median(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Use boosted trees to predict whether each complete test ad's CTR exceeds the training median."""
    median = compute_mean_and_quantile(
        filter_complete_ads(train_df), LABEL, 0.5
    ).first()["quantile"]
    is_above_median = (col(LABEL) > median).cast("int")
    model = fit_boosted(
        filter_complete_ads(train_df).withColumn("label", is_above_median),
        learners.boosted_classifier(),
        FEATURES,
        "label",
    )
    scored_df = model.transform(filter_complete_ads(test_df))
    probabilities_df = scored_df.select(
        "ad_id",
        is_above_median.alias("label"),
        vector_to_array("probability")[1].alias("probability"),
    )
    return probabilities_df.withColumn(
        "predicted", (col("probability") > 0.5).cast("int")
    )


def tune_regressors(train_df: DataFrame) -> tuple[dict[str, SearchResult], float]:
    """Tune each regressor family on the same split of a materialised ``train_df``; return the results and mean CTR."""
    tree_search_spaces = {
        "tree": (learners.tree_regressor(), build_param_grid(maxDepth=[5, 8])),
        "forest": (learners.forest_regressor(), build_param_grid(maxDepth=[5, 7])),
        "boosted": (learners.boosted_regressor(), build_param_grid(maxIter=[8, 16])),
    }
    linear_grid = [
        {**RECOMMENDED_PARAMS, "regParam": penalty}
        for penalty in (0.001, 0.1, RECOMMENDED_PARAMS["regParam"])
    ]
    linear_result, best_fit = search_elastic_nets(
        train_df, FEATURES, LABEL, linear_grid
    )
    return {
        "linear": linear_result,
        **grid_search(train_df, tree_search_spaces, FEATURES, LABEL),
    }, best_fit.training.label_mean
