"""Streaming model inference for incoming ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallyline.ml.models import PREDICTION_COL, load_model, score
from tallyline.sources import csv_files, files
from tallyline.sources.tables import ADS_TO_SCORE
from tallyline.streaming.job import StreamingJob


class CtrScoring(StreamingJob):
    """Scores ads with a saved model and appends ``ad_id,prediction`` CSV rows to the ``predictions`` directory.

    Spark's file sink records each committed batch's files in ``_spark_metadata``. Spark reads only those files, so
    it sees each ad exactly once, even after a restart. External readers must also use that log.
    """

    source = ADS_TO_SCORE

    def __init__(self, spark: SparkSession, folder: str, model_dir: str):
        super().__init__(spark, folder)
        self._model = load_model(model_dir)
        self._predictions = files.join(folder, "predictions")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        scored_df = score(self._model, stream_df).select("ad_id", PREDICTION_COL)
        return scored_df.writeStream.format("csv").options(
            path=self._predictions, **csv_files.CSV_OPTIONS
        )

    def read(self) -> DataFrame:
        schema = StructType.fromDDL(f"ad_id bigint, {PREDICTION_COL} double")
        return csv_files.read_csv(self.spark, self._predictions, schema)
