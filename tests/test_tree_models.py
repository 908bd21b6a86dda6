"""Tests for tree, random forest, gradient-boosted and classification models, including held-out accuracy."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, randn, spark_partition_id

from tallyline.ml import learners
from tallyline.ml.forest_search import search_forests
from tallyline.ml.metrics import compute_class_metrics
from tallyline.ml.models import (
    fit_pipelines,
    fit_pipeline,
    load_model,
    save_model,
    score,
    predict_with_models,
)
from tallyline.ml.preparation import vectorisation_stage, cache_training_rows
from tallyline.ml.tuning import fit_boosted, build_param_grid, grid_search, is_held_out
from tallyline.operators.ad_features import FEATURES
from tallyline.plans import ctr_model, species_model
from tallyline.queries import ctr_models, sample_models
from tallyline.session import in_parallel, create_summary_df
from tallyline.sources.tables import (
    CTR_TEST,
    CTR_TRAIN,
    FLOWER_MEASUREMENTS,
    FLOWER_SAMPLES,
)
from tests.brute_force import load_complete_rows, rmse
from tests.comparing import assert_rows
from tests.made_up import make_df


@pytest.mark.parametrize(
    ("query", "share_of_baseline"),
    [
        (ctr_models.ctr_tree_regressor, 0.7),
        (ctr_models.ctr_forest_regressor, 0.65),
        (ctr_models.ctr_boosted_regressor, 0.65),
    ],
)
def test_regressors_outperform_mean_baseline(spark, data_dir, query, share_of_baseline):
    train = load_complete_rows(CTR_TRAIN, data_dir)
    test = load_complete_rows(CTR_TEST, data_dir)
    scored = query(spark, data_dir).toPandas()
    assert sorted(zip(scored.ad_id, scored.ctr)) == sorted(zip(test.ad_id, test.ctr))
    assert rmse(scored.ctr, scored.prediction) < share_of_baseline * rmse(
        test.ctr, train.ctr.mean()
    )


def test_forest_regressor_is_deterministic(spark, awkward_dir):
    assert_rows(
        *(ctr_models.ctr_forest_regressor(spark, awkward_dir) for _ in range(2))
    )


def test_boosted_classifier_predicts_ctr_above_training_median(spark, data_dir):
    train = load_complete_rows(CTR_TRAIN, data_dir)
    test = load_complete_rows(CTR_TEST, data_dir)
    scored = ctr_models.ctr_boosted_classifier(spark, data_dir).toPandas()
    assert sorted(zip(scored.ad_id, scored.label)) == sorted(
        zip(test.ad_id, test.ctr > train.ctr.median())
    )
    assert (
        scored.probability.between(0, 1).all()
        and (scored.predicted == (scored.probability > 0.5)).all()
    )
    assert (scored.predicted == scored.label).mean() > 0.75


def test_compare_models_saves_model_with_lowest_validation_rmse(
    spark, awkward_dir, tmp_path
):
    paths = (CTR_TRAIN.path_in(awkward_dir), CTR_TEST.path_in(awkward_dir))
    model_dir = str(tmp_path / "model")
    results = ctr_model.compare_models(spark, *paths, model_dir).collect()
    train = load_complete_rows(CTR_TRAIN, awkward_dir)
    test = load_complete_rows(CTR_TEST, awkward_dir)
    assert {result.model for result in results} == {
        "linear",
        "tree",
        "forest",
        "boosted",
    }
    for result in results:
        assert result.candidates >= 2 and result.test_rows == len(test)
        assert (
            result.test_rmse
            < result.baseline_rmse
            == pytest.approx(rmse(test.ctr, train.ctr.mean()))
        )
    (best,) = (result for result in results if result.is_best)
    assert best.validation_rmse == min(result.validation_rmse for result in results)
    assert ctr_model.evaluate_model(
        spark, *paths, model_dir
    ).first().rmse == pytest.approx(best.test_rmse)


def test_classifiers_use_same_split_and_report_test_accuracy(spark, data_dir):
    flowers = load_complete_rows(FLOWER_SAMPLES, data_dir)
    queries = (
        sample_models.flower_decision_tree,
        sample_models.flower_random_forest,
        sample_models.flower_logistic_regression,
    )
    test_splits = set()
    for query in queries:
        scored = query(spark, data_dir).toPandas()
        train = scored[scored.split == "train"]
        test = scored[scored.split == "test"]
        assert sorted(zip(scored.sample_id, scored.species)) == sorted(
            zip(flowers.sample_id, flowers.species)
        )
        assert len(test) / len(scored) == pytest.approx(
            0.2, abs=2 / np.sqrt(len(scored))
        )
        assert set(scored.predicted) <= set(train.species)
        assert set(scored.accuracy) == {(test.predicted == test.species).mean()}
        assert scored.accuracy[0] > 0.85
        test_splits.add(frozenset(test.sample_id))
    assert len(test_splits) == 1


def test_saved_classifier_handles_unseen_labels_missing_labels_and_null_features(
    spark, awkward_dir, tmp_path
):
    train_df = FLOWER_SAMPLES.load(spark, awkward_dir)
    model = fit_pipeline(
        train_df, learners.tree_classifier(), FLOWER_MEASUREMENTS, "species"
    )
    save_model(model, str(tmp_path / "model"))
    loaded_model = load_model(str(tmp_path / "model"))
    small_flower = dict.fromkeys(FLOWER_MEASUREMENTS, 10.0)
    flowers = make_df(
        spark,
        FLOWER_SAMPLES,
        [
            {**small_flower, "species": "never seen"},
            {**small_flower, "petal_width": None},
        ],
    )
    for input_df in (flowers, flowers.drop("species")):
        assert_rows(
            score(loaded_model, input_df).select("predicted"),
            [("alba",), (None,)],
            ordered=True,
        )


@pytest.mark.parametrize(
    "query",
    [sample_models.flower_decision_tree, sample_models.flower_logistic_regression],
)
def test_fit_raises_on_empty_input(spark, empty_dir, query):
    with pytest.raises(ValueError, match="no complete rows"):
        query(spark, empty_dir)


def test_save_model_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        save_model(vectorisation_stage(["x"]), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_grid_search_selects_classifier_by_validation_accuracy(spark, awkward_dir):
    flowers = FLOWER_SAMPLES.load(spark, awkward_dir).dropna()
    family = (
        learners.logistic_classifier(max_iter=8),
        build_param_grid(regParam=[1000.0, 0.01]),
    )
    search = grid_search(
        flowers, {"logistic": family}, FLOWER_MEASUREMENTS, "species", key="sample_id"
    )["logistic"]
    held_out = flowers.where(is_held_out("sample_id")).toPandas()
    high_reg_trial, low_reg_trial = search.trials
    assert (
        high_reg_trial.score
        == (held_out.species == "alba").mean()
        < low_reg_trial.score
    )
    assert search.best is low_reg_trial and search.model.stages[2].getRegParam() == 0.01


def test_class_metrics_include_actual_only_and_predicted_only_classes(spark):
    scored = create_summary_df(
        spark,
        [("a", "a"), ("a", "a"), ("a", "c"), ("b", "a")],
        "kind string, predicted string",
    )
    expected = [
        ("a", 3, 3, 2 / 3, 2 / 3),
        ("b", 1, 0, None, 0.0),
        ("c", 0, 1, 0.0, None),
    ]
    assert_rows(compute_class_metrics(scored, "kind"), expected)


def test_most_frequent_species_have_high_recall(spark, sample_dir):
    class_metrics = sample_models.flower_class_quality(spark, sample_dir).toPandas()
    assert class_metrics.actual_rows.sum() == class_metrics.predicted_rows.sum()
    assert (class_metrics.nlargest(3, "actual_rows").recall > 0.8).all()


def test_forest_fits_noise_free_target_exactly(spark):
    df = spark.range(20_000).select(
        (col("id") % 2).alias("a"), (col("id") % 4 > 1).cast("int").alias("b")
    )
    df = df.withColumn("y", 10.0 * df.a + 5 * df.b)
    scored = score(
        fit_pipeline(df, learners.forest_regressor(), ["a", "b"], "y"), df.distinct()
    )
    assert_rows(
        scored.select("y", "prediction"),
        [(value, value) for value in (0.0, 5.0, 10.0, 15.0)],
    )


@pytest.mark.parametrize(
    "learner",
    [
        learners.tree_regressor,
        partial(learners.forest_regressor, 4),
        partial(learners.boosted_regressor, 3),
    ],
)
def test_tree_predictions_match_reference_mllib_pipeline(spark, awkward_dir, learner):
    ads = CTR_TRAIN.load(spark, awkward_dir)
    with cache_training_rows(ads, [*FEATURES, "ctr"]) as train_df:
        assert_rows(train_df, ads.dropna().select(train_df.columns))
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        reference = Pipeline(stages=[assembler, learner().setLabelCol("ctr")]).fit(
            train_df
        )
    scored, (expected, actual) = predict_with_models(
        [reference, fit_pipeline(ads, learner(), FEATURES, "ctr")], ads.dropna()
    )
    assert scored.where(F.abs(expected - actual) > 1e-9).isEmpty()


def test_forest_is_independent_of_input_partitioning(spark, awkward_dir):
    ads = CTR_TRAIN.load(spark, awkward_dir).dropna()
    learner = learners.forest_regressor(trees=3, depth=4)
    models = [
        fit_pipeline(ads.repartition(partitions), learner, FEATURES, "ctr")
        for partitions in (2, 13)
    ]
    scored, (first, second) = predict_with_models(models, ads)
    assert scored.where(F.abs(first - second) > 1e-9).isEmpty()


def test_duplicate_rows_are_distributed_evenly_across_partitions(spark):
    with cache_training_rows(
        spark.range(1002).select(lit(1.5).alias("x")), ["x"]
    ) as df:
        assert sorted(
            row[1] for row in df.groupBy(spark_partition_id()).count().collect()
        ) == [250, 250, 251, 251]


@pytest.mark.parametrize(("partitions", "fits"), [(1, 8), (4, 2), (9, 1)])
def test_fit_concurrency_decreases_as_partition_count_grows(
    spark, monkeypatch, partitions, fits
):
    thread_counts = []

    def in_parallel_spy(session, action, items, threads=8):
        thread_counts.append(threads)
        return in_parallel(session, action, items, threads)

    monkeypatch.setattr("tallyline.ml.models.in_parallel", in_parallel_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    df = spark.range(0, 200, 1, partitions).selectExpr(
        "id % 2 AS x", "string(id % 2) AS kind"
    )
    models = fit_pipelines(
        df,
        [learners.forest_classifier(num_trees, depth=1) for num_trees in (2, 3)],
        ["x"],
        "kind",
    )
    assert thread_counts == [fits] and [
        model.stages[2].getNumTrees for model in models
    ] == [2, 3]


def test_batch_fit_uses_replicated_cache_and_matches_individual_fits(
    spark, monkeypatch
):
    forests = [learners.forest_classifier(3, depth) for depth in (2, 4)]
    fit_calls = []
    original_fit = type(forests[0]).fit

    def fit_spy(learner, prepared_df):
        fit_calls.append((prepared_df, prepared_df.storageLevel))
        return original_fit(learner, prepared_df)

    monkeypatch.setattr(type(forests[0]), "fit", fit_spy)
    df = spark.range(0, 300, 1, 3).selectExpr(
        "id % 17 AS x", "id % 5 AS y", "string((x + y) div 7) AS kind"
    )
    batch_models = fit_pipelines(df, forests, ["x", "y"], "kind")
    assert [(level.replication, level.deserialized) for _, level in fit_calls] == [
        (2, False)
    ] * 2
    assert not any(prepared_df.storageLevel.useMemory for prepared_df, _ in fit_calls)
    for forest, model in zip(forests, batch_models):
        (individual_model,) = fit_pipelines(df, [forest], ["x", "y"], "kind")
        assert model.transform(df).collect() == individual_model.transform(df).collect()


def test_multi_model_scoring_assembles_features_once_and_matches_individual_predictions(
    spark,
):
    df = spark.range(0, 300, 1, 2).selectExpr(
        "id % 17 AS x", "id % 5 AS y", "string((x + y) div 7) AS kind"
    )
    models = fit_pipelines(
        df,
        [learners.forest_classifier(2, depth) for depth in (1, 4)],
        ["x", "y"],
        "kind",
    )
    scored, prediction_cols = predict_with_models(models, df)
    assert (
        scored._jdf.queryExecution().optimizedPlan().toString().count("UDF(struct(")
        == 1
    )
    assert (
        scored.columns[:-2] == df.columns
        and not scored.where(prediction_cols[0] != prediction_cols[1]).isEmpty()
    )
    for model, prediction_col in zip(models, prediction_cols):
        expected = model.transform(df)
        assert "probability" in expected.columns
        assert_rows(
            scored.select("x", "y", prediction_col.alias("predicted")),
            expected.select("x", "y", "predicted"),
        )


def test_labels_are_indexed_by_frequency_and_class_limit_is_enforced(
    spark, monkeypatch
):
    df = create_summary_df(
        spark,
        [(0, "common")] * 50 + [(x, "a rare one") for x in range(1, 11)],
        "x int, kind string",
    )
    assert fit_pipeline(df, learners.tree_classifier(), ["x"], "kind").stages[
        0
    ].labels == ["common", "a rare one"]
    monkeypatch.setattr("tallyline.ml.models.MAX_CLASSES", 1)
    with pytest.raises(ValueError, match="more than 1 different"):
        fit_pipeline(df, learners.tree_classifier(), ["x"], "kind")


def test_boosting_stops_early_when_validation_error_stops_improving(spark):
    noise_df = spark.range(0, 600, 1, 1).select(rand(1).alias("x"), randn(2).alias("y"))
    assert (
        fit_boosted(noise_df, learners.boosted_regressor(trees=30), ["x"], "y")
        .stages[-1]
        .getNumTrees
        < 5
    )


def test_full_forest_grid_reports_reproducible_accuracy_and_saved_model_predicts_species(
    spark, sample_dir, tmp_path
):
    flowers = FLOWER_SAMPLES.load(spark, sample_dir)
    model_dir = str(tmp_path / "model")
    trials = sorted(
        species_model.train_model(
            spark, FLOWER_SAMPLES.path_in(sample_dir), model_dir
        ).collect()
    )
    best = max(trials, key=lambda trial: trial.accuracy)
    assert len({trial[:3] for trial in trials}) == 56
    assert [trial for trial in trials if trial.is_best] == [
        best
    ] and best.accuracy > 0.85
    assert best.samples == len(load_complete_rows(FLOWER_SAMPLES, sample_dir))
    assert best.validation_rows == pytest.approx(
        best.samples / 5, abs=2 * np.sqrt(best.samples)
    )

    split_df = flowers.withColumn("held_out", is_held_out("sample_id"))
    with cache_training_rows(
        split_df, [*FLOWER_MEASUREMENTS, "species", "held_out"]
    ) as cached_df:
        for trial in (trials[0], trials[17], trials[47]):
            learner = learners.forest_classifier(
                trial.num_trees, trial.max_depth, trial.impurity
            )
            (model,) = fit_pipelines(
                cached_df.where("NOT held_out"),
                [learner],
                FLOWER_MEASUREMENTS,
                "species",
            )
            correct_count = (
                model.transform(cached_df.where("held_out"))
                .where("predicted = species")
                .count()
            )
            assert correct_count / trial.validation_rows == trial.accuracy

    flowers.drop("species").write.parquet(str(tmp_path / "unlabelled"))
    scored = species_model.predict(
        spark, model_dir, str(tmp_path / "unlabelled"), str(tmp_path / "named")
    )
    assert_rows(
        scored.select("impurity", "max_depth", "num_trees").distinct(), [best[:3]]
    )
    scored = scored.join(flowers, "sample_id", "full").toPandas()
    assert len(scored) == flowers.count() and scored.impurity.notna().all()
    assert (
        scored.predicted.isna() == scored[list(FLOWER_MEASUREMENTS)].isna().any(axis=1)
    ).all()
    assert (scored.dropna().predicted == scored.dropna().species).mean() > 0.85


def test_forest_search_is_deterministic_and_refits_with_best_params(spark, awkward_dir):
    flowers = FLOWER_SAMPLES.load(spark, awkward_dir)
    param_grid = build_param_grid(
        impurity=["entropy"], maxDepth=[1, 3], numTrees=[2, 5]
    )
    first, second = (
        search_forests(flowers, FLOWER_MEASUREMENTS, "species", "sample_id", param_grid)
        for _ in range(2)
    )
    forest = first.model.stages[2]
    assert first.trials == second.trials
    assert (forest.getImpurity(), forest.getMaxDepth(), forest.getNumTrees) == tuple(
        first.best.setting.values()
    )
