"""Fit MLlib estimators as pipelines that include feature preparation, and score data with the fitted models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import nullcontext
from itertools import takewhile

from pyspark import StorageLevel
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit, when

from tallyline.ml.preparation import assembler_stage, is_complete, cache_training_rows
from tallyline.session import in_parallel, persisted
from tallyline.sources import files

PREDICTION_COL = "prediction"
PREDICTED_CLASS_COL = "predicted"
LABEL_INDEX_COL = "class_number"

# Limits model size: every tree node stores a count per class, and every task holds the model in memory.
MAX_CLASSES = 10_000

_SAVED_MODEL_ENTRIES = frozenset({"metadata", "stages"})
_MAX_PARALLEL_FITS = 8
_PARTITIONS_PER_CORE = 4

# Training tasks run where their data is cached. Without replication, the executor with the most cached data is a
# bottleneck for every fit; a second replica lets a less busy executor run the task. Serialized replicas are compressed.
_TRAINING_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_2


def fit_pipeline(
    df: DataFrame, estimator: Estimator, features: Sequence[str], label: str
) -> PipelineModel:
    """Fit ``estimator`` on the complete rows of ``df`` and return a pipeline that takes the raw feature columns."""
    with cache_training_rows(df, [*features, label]) as train_df:
        return fit_pipelines(train_df, [estimator], features, label)[0]


def fit_pipelines(
    train_df: DataFrame,
    estimators: Sequence[Estimator],
    features: Sequence[str],
    label: str,
) -> list[PipelineModel]:
    """Fit one pipeline per estimator in parallel, on a DataFrame from ``cache_training_rows``.

    String labels are indexed by descending frequency, and the models map predictions back to class names in
    ``predicted``. Raises ``ValueError`` if there are more than ``MAX_CLASSES`` distinct string labels.
    """
    if train_df.isEmpty():
        raise ValueError(f"no complete rows to learn {label} from")
    pre_stages, post_stages, indexer = [assembler_stage(features)], [], None
    if dict(train_df.dtypes)[label] == "string":
        indexer = _fit_label_indexer(train_df, label)
        label_decoder = IndexToString(
            inputCol=PREDICTION_COL,
            outputCol=PREDICTED_CLASS_COL,
            labels=indexer.labels,
        )
        pre_stages, post_stages, label = (
            [indexer, *pre_stages],
            [label_decoder],
            LABEL_INDEX_COL,
        )

    prepared_df = PipelineModel(pre_stages).transform(train_df).drop(*features)
    with (
        persisted(prepared_df, _TRAINING_STORAGE_LEVEL)
        if len(estimators) > 1
        else nullcontext()
    ):
        num_threads = _get_fit_parallelism(prepared_df) if len(estimators) > 1 else 1
        models = in_parallel(
            train_df.sparkSession,
            lambda est: est.copy().setLabelCol(label).fit(prepared_df),
            estimators,
            num_threads,
        )
    if indexer:
        # Allow unseen labels only after fitting; during training this would add an empty class.
        indexer.setHandleInvalid("keep")
    return [PipelineModel([*pre_stages, model, *post_stages]) for model in models]


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the model's outputs to a batch or streaming DataFrame. Rows with a missing feature get null outputs."""
    features = next(
        stage for stage in model.stages if isinstance(stage, VectorAssembler)
    ).getInputCols()
    scored_df = _transform(model, df)
    has_all_features = is_complete(df, features)
    output_cols = [name for name in scored_df.columns if name not in df.columns]
    return scored_df.withColumns(
        {name: when(has_all_features, col(name)) for name in output_cols}
    )


def predict_with_models(
    models: Sequence[PipelineModel], df: DataFrame
) -> tuple[DataFrame, list[Column]]:
    """Add one prediction column per model, so that all models can be evaluated in a single scan.

    Returns the DataFrame and the prediction columns. ``df`` must contain only complete rows. Leading stages shared
    by all models, such as those from a single ``fit_pipelines`` call, run only once.
    """
    input_cols = df.columns
    prediction_cols = [f"_answer_{index}" for index in range(len(models))]
    steps = zip(*(model.stages for model in models))
    shared_stages = [
        stages[0]
        for stages in takewhile(
            lambda stages: all(s is stages[0] for s in stages), steps
        )
    ]
    df = _build_prediction_model(shared_stages).transform(df)
    for model, prediction_col in zip(models, prediction_cols):
        scored_df = _build_prediction_model(
            model.stages[len(shared_stages) :]
        ).transform(df)
        output_col = (
            PREDICTED_CLASS_COL
            if isinstance(model.stages[-1], IndexToString)
            else PREDICTION_COL
        )
        df = scored_df.select(*df.columns, col(output_col).alias(prediction_col))
    return df.select(*input_cols, *prediction_cols), [
        col(name) for name in prediction_cols
    ]


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model in MLlib format. Overwrites an existing model, but not a directory with any other contents."""
    if not _SAVED_MODEL_ENTRIES.issuperset(
        files.list_names(SparkSession.active(), path)
    ):
        raise FileExistsError(f"{path} holds something other than a saved model")
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved model."""
    return PipelineModel.load(path)


def _get_fit_parallelism(df: DataFrame) -> int:
    """Return the number of concurrent fits needed to keep the cores busy, up to ``_MAX_PARALLEL_FITS``.

    Each tree estimator caches its own copy of the training data, with a weight per tree. On a large table, extra
    fits would only wait for cores while their copies evict each other from memory.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        _MAX_PARALLEL_FITS,
        math.ceil(_PARTITIONS_PER_CORE * num_cores / df.rdd.getNumPartitions()),
    )


def _build_prediction_model(stages: Sequence[Transformer]) -> PipelineModel:
    """Build a pipeline in which random forest classifiers skip their raw prediction and probability columns."""
    return PipelineModel(
        [
            (
                stage.copy({stage.rawPredictionCol: "", stage.probabilityCol: ""})
                if isinstance(stage, RandomForestClassificationModel)
                else stage
            )
            for stage in stages
        ]
    )


def _transform(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply the model, using column arithmetic for plain linear regression to avoid building a vector per row."""
    match model.stages:
        case [VectorAssembler() as assembler, LinearRegressionModel() as linear_model]:
            weights = zip(
                assembler.getInputCols(),
                linear_model.coefficients.toArray().tolist(),
                strict=True,
            )
            terms = (col(name).cast("double") * weight for name, weight in weights)
            return df.withColumn(
                linear_model.getPredictionCol(), sum(terms, lit(linear_model.intercept))
            )
    return model.transform(df)


def _fit_label_indexer(df: DataFrame, label: str) -> StringIndexerModel:
    classes = (
        df.groupBy(label)
        .agg(count("*").alias("_rows"))
        .orderBy(desc("_rows"), label)
        .take(MAX_CLASSES + 1)
    )
    if len(classes) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} different values")
    return StringIndexerModel.from_labels(
        [name for name, _ in classes], label, LABEL_INDEX_COL
    )
