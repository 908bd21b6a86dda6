"""Training and batch prediction jobs for the flower species classifier."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyline.ml.forest_search import FOREST_GRID, search_forests
from tallyline.ml.models import PREDICTED_CLASS_COL, load_model, save_model, score
from tallyline.ml.tuning import Hyperparameters, tuning_report
from tallyline.sources.parquet import read_or_empty
from tallyline.sources.tables import (
    FLOWER_MEASUREMENTS,
    FLOWER_SAMPLES,
    FLOWERS_TO_CLASSIFY,
)

logger = logging.getLogger(__name__)


def train_model(
    spark: SparkSession,
    labelled_path: str,
    model_folder: str,
    param_grid: Sequence[Hyperparameters] = FOREST_GRID,
) -> DataFrame:
    """Tune a random forest, save the refitted best model, and return one row per hyperparameter combination.

    The saved model includes its feature preprocessing and species labels, and overwrites any existing model.
    """
    flowers = FLOWER_SAMPLES.read(spark, labelled_path)
    search = search_forests(
        flowers, FLOWER_MEASUREMENTS, "species", "sample_id", param_grid
    )
    save_model(search.model, model_folder)
    logger.info("Best forest %s: accuracy %s", search.best.setting, search.best.score)
    report = tuning_report(
        spark, search, "impurity string, max_depth int, num_trees int, accuracy double"
    )
    counts = {"samples": search.rows, "validation_rows": search.validation_rows}
    return report.withColumns(
        {name: lit(count).cast("long") for name, count in counts.items()}
    )


def predict(
    spark: SparkSession, model_folder: str, input_path: str, output_folder: str
) -> DataFrame:
    """Predict species with a saved model, write the predictions to a new Parquet folder, and return them.

    The input does not need a species label. Rows with a missing measurement are kept with a null prediction.
    Each output row also includes the model's hyperparameters.
    """
    flowers = FLOWERS_TO_CLASSIFY.read(spark, input_path)
    model = load_model(model_folder)
    (forest,) = (
        stage
        for stage in model.stages
        if isinstance(stage, RandomForestClassificationModel)
    )
    predictions = score(model, flowers).select(
        "sample_id",
        PREDICTED_CLASS_COL,
        lit(forest.getImpurity()).alias("impurity"),
        lit(forest.getMaxDepth()).alias("max_depth"),
        lit(forest.getNumTrees).alias("num_trees"),
    )
    predictions.write.parquet(output_folder)
    return read_or_empty(spark, output_folder, predictions.schema)
