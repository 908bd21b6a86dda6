"""Compare linear models fitted from moments with MLlib fits on the raw rows and NumPy references."""

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col

from tallyline.functions.sampling import uniform_random
from tallyline.ml import ctr, linear
from tallyline.ml.models import fit_pipeline, score
from tallyline.ml.moments import compute_moments_by_group
from tallyline.ml.tuning import build_param_grid
from tallyline.operators.ad_features import FEATURES, LABEL
from tallyline.queries import ctr_models, features, sample_models
from tallyline.session import create_summary_df
from tallyline.sources.tables import CTR_TEST, CTR_TRAIN, REGRESSION_SAMPLES
from tests.brute_force import load_complete_rows, fit_elastic_net, to_matrix, rmse
from tests.comparing import assert_rows, connect_duckdb


def test_merged_group_moments_match_full_dataset(spark, awkward_dir):
    first, second = compute_moments_by_group(
        CTR_TRAIN.load(spark, awkward_dir), FEATURES, LABEL, col("has_video")
    ).values()
    values = to_matrix(load_complete_rows(CTR_TRAIN, awkward_dir), [*FEATURES, LABEL])
    merged = first + second
    assert merged.count == len(values)
    assert merged.mean == pytest.approx(values.mean(axis=0), rel=1e-12)
    assert merged.covariance == pytest.approx(np.cov(values.T, bias=True), rel=1e-9)
    assert (
        first.deviation[FEATURES.index("has_video")]
        == second.deviation[FEATURES.index("has_video")]
        == 0
    )


def test_fit_from_moments_matches_mllib_fit(spark, sample_dir):
    ads = CTR_TRAIN.load(spark, sample_dir)
    mllib_model = fit_pipeline(
        ads, LinearRegression(**ctr.RECOMMENDED_PARAMS), FEATURES, LABEL
    ).stages[-1]
    fit = ctr.fit_recommended(ads)
    assert fit.coefficients == pytest.approx(
        mllib_model.coefficients.toArray(), rel=1e-6
    )
    assert fit.intercept == pytest.approx(mllib_model.intercept, rel=1e-6)
    assert (fit.rmse(), fit.r2()) == pytest.approx(
        (mllib_model.summary.rootMeanSquaredError, mllib_model.summary.r2)
    )


def test_expression_scoring_matches_mllib_transform(spark, awkward_dir):
    ads = ctr.filter_complete_ads(CTR_TRAIN.load(spark, awkward_dir))
    model = ctr.fit_recommended(ads).model
    assert_rows(score(model, ads), model.transform(ads).drop("features"), ordered=True)


def test_model_predicts_from_uncentred_feature_with_large_offset(spark):
    df = spark.range(50).select(
        (col("id") + 1e12).alias("x"), (col("id") * 2.0).alias("y")
    )
    fit = linear.fit_linear_regression(df, ["x"], "y", {"regParam": 0.0})
    assert [row.prediction for row in score(fit.model, df).collect()] == pytest.approx(
        range(0, 100, 2), abs=0.01
    )


def assert_minimiser(report, x, y, reg_param, l1_ratio, digits):
    expected_coefficients, _ = fit_elastic_net(x, y, reg_param, l1_ratio)
    intercept, *coefficients = report.coefficient
    assert np.all(
        np.abs(coefficients - expected_coefficients) * x.std(axis=0) < 0.005 * y.std()
    )
    predictions = x @ coefficients + intercept
    assert np.mean(y - predictions) == pytest.approx(0, abs=1e-5)
    error = rmse(y, predictions)
    assert list(report.iloc[0, 2:]) == pytest.approx(
        [len(y), error, 1 - error**2 / y.var()], abs=10**-digits
    )


def test_recommended_fit_minimises_objective(spark, data_dir):
    ads = load_complete_rows(CTR_TRAIN, data_dir)
    report = ctr_models.fit_ctr_recommended(spark, data_dir).toPandas()
    assert list(report.term) == ["intercept", *FEATURES]
    assert_minimiser(
        report, to_matrix(ads, FEATURES), ads.ctr.to_numpy(), 0.4, 0.8, digits=9
    )


def test_vector_fit_skips_incomplete_rows_and_gives_constant_features_zero_weight(
    spark, data_dir
):
    samples = load_complete_rows(REGRESSION_SAMPLES, data_dir)
    samples = samples[
        [
            len(values) == 10 and not np.isnan(values).any()
            for values in samples.features
        ]
    ]
    x = np.stack(samples.features)
    report = sample_models.fit_linear_regression(spark, data_dir).toPandas()
    assert list(report.term) == list(range(11))
    assert not report.coefficient[1:][np.ptp(x, axis=0) == 0].any()
    assert_minimiser(report, x, samples.label.to_numpy(), 0.5, 0.75, digits=3)


def test_regularisation_path_ends_at_mean_baseline(spark, awkward_dir):
    train = load_complete_rows(CTR_TRAIN, awkward_dir)
    test = load_complete_rows(CTR_TEST, awkward_dir)
    path = ctr_models.ctr_penalty_path(spark, awkward_dir).collect()
    for penalty, *errors in path:
        coefficients, intercept = fit_elastic_net(
            to_matrix(train, FEATURES), train.ctr.to_numpy(), penalty, 0.8
        )
        expected = [
            rmse(ads.ctr, to_matrix(ads, FEATURES) @ coefficients + intercept)
            for ads in (train, test)
        ]
        assert errors == pytest.approx(expected, rel=1e-4)
    assert path[-1].test_rmse == pytest.approx(rmse(test.ctr, train.ctr.mean()))


def test_grid_search_scores_on_validation_set_and_refits_best_params(spark, sample_dir):
    ads = CTR_TRAIN.load(spark, sample_dir)
    param_grid = build_param_grid(
        maxIter=[100, 200], regParam=[1.0, 0.1], elasticNetParam=[0.5]
    )
    search, best_fit = linear.search_elastic_nets(
        ads, FEATURES, LABEL, param_grid, key="ad_id"
    )

    rows = (
        ctr.filter_complete_ads(ads)
        .withColumn("held_out", uniform_random(key="ad_id") >= 0.8)
        .toPandas()
    )
    train = rows[~rows.held_out]
    validation = rows[rows.held_out]
    for trial in search.trials:
        coefficients, intercept = fit_elastic_net(
            to_matrix(train, FEATURES),
            train.ctr.to_numpy(),
            trial.setting["regParam"],
            0.5,
        )
        assert trial.score == pytest.approx(
            rmse(
                validation.ctr,
                to_matrix(validation, FEATURES) @ coefficients + intercept,
            ),
            1e-4,
        )
    assert search.best is search.trials[1]
    assert best_fit.training.count == len(rows)


def test_logged_ad_predictions_are_ratios_not_percentages(spark, awkward_dir):
    train = load_complete_rows(CTR_TRAIN, awkward_dir)
    ads = connect_duckdb(awkward_dir).sql(features.AD_FEATURES_SQL).df()
    coefficients, intercept = fit_elastic_net(
        to_matrix(train, FEATURES), train.ctr.to_numpy(), 0.4, 0.8
    )
    joined = ads.merge(
        ctr_models.score_logged_ads(spark, awkward_dir).toPandas(),
        how="outer",
        validate="1:1",
    )
    assert len(joined) == len(ads) and joined.prediction.isna().any()
    expected = (to_matrix(joined, FEATURES) @ coefficients + intercept) / 100
    assert joined.prediction.to_numpy() == pytest.approx(
        expected, rel=1e-3, nan_ok=True
    )
    assert joined.observed_ctr.equals(joined.ctr)


def test_calibration_buckets_cover_test_set_in_prediction_order(spark, data_dir):
    buckets = ctr_models.ctr_calibration(spark, data_dir).toPandas()
    test = load_complete_rows(CTR_TEST, data_dir)
    fit = ctr.fit_recommended(CTR_TRAIN.load(spark, data_dir))
    ranked = test.assign(
        predicted=to_matrix(test, FEATURES) @ fit.coefficients + fit.intercept
    ).sort_values("predicted")
    buckets = buckets.sort_values("bucket")
    expected = (
        ranked[["predicted", "ctr"]]
        .groupby(np.repeat(buckets.bucket, buckets.test_rows).to_numpy())
        .mean()
    )
    assert buckets[["predicted", "observed"]].to_numpy() == pytest.approx(
        expected.to_numpy()
    )
    assert list(buckets.test_rows / len(test)) == pytest.approx([0.1] * 10, abs=0.04)


@pytest.mark.parametrize(
    ("rows", "wanted"),
    [
        ([(0, 0, 3), (1, 0, 5), (0, 2, 4), (4, 4, 13)], (4, 3, 2, 0.5, 0, 1)),
        ([(0, 0, 3), (1, 0, 3), (0, 2, 3)], (3, 3, 0, 0, 0, None)),
        (
            [(0.1, 0.3, 1), (0.2, 0.6, 5), (0.7, 2.1, 2)],
            (3, None, None, None, None, None),
        ),
        (
            [(0.1, 1, 1), (0.1, 2, 5), (0.1, 4, 2), (None, 1, 1)],
            (3, None, None, None, None, None),
        ),
    ],
    ids=["perfect", "constant label", "proportional features", "constant feature"],
)
def test_least_squares_returns_unique_solution_or_nulls(spark, rows, wanted):
    fit = linear.fit_least_squares(
        create_summary_df(spark, rows, "a double, b double, y double"), ["a", "b"], "y"
    )
    assert tuple(fit.first()) == pytest.approx(wanted, abs=1e-6)


def test_fit_rejects_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no complete rows"):
        ctr_models.fit_ctr_recommended(spark, empty_dir)
