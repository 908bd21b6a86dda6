"""Command-line interface. Each command is a function whose signature and docstring define its arguments and help."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyline.functions.clock import LOCAL_ZONE
from tallyline.ml import ctr
from tallyline.plans import (
    ctr_model,
    daily_retrain,
    incremental,
    intake,
    reports,
    species_model,
    training_sets,
)
from tallyline.queries.catalog import QUERIES, get_query_description
from tallyline.session import open_session
from tallyline.sources import csv_files
from tallyline.sources.tables import AD_EVENTS, TAXI_CARS, TAXI_TRIPS, SchemaError
from tallyline.streaming.ads import (
    CampaignSpend,
    ClickAudit,
    DailyLeaders,
    DailyStats,
    HourlyPlatform,
)
from tallyline.streaming.closed_hours import ClosedHours
from tallyline.streaming.ingest import IngestOnce
from tallyline.streaming.scoring import CtrScoring
from tallyline.streaming.trips import CarModelUsage, SlidingDemand

logger = logging.getLogger(__name__)

DEFAULT_MODEL_FOLDER = "ctr_model"

_MERGED_TABLES = {
    "features": incremental.AdFeatureTable,
    "revenue": incremental.EventDayRevenue,
}
_STREAMING_JOBS = {
    "daily-stats": DailyStats,
    "hourly-platform": HourlyPlatform,
    "campaign-spend": CampaignSpend,
    "click-audit": ClickAudit,
    "daily-leaders": DailyLeaders,
    "closed-hours": ClosedHours,
    "ingest-once": IngestOnce,
    "trip-demand": SlidingDemand,
}

_PATH_ERROR_MESSAGES = {
    "PATH_NOT_FOUND": "{path} does not exist\n",
    "PATH_ALREADY_EXISTS": "{outputPath} exists already\n",
}

_ARGUMENTS = {
    "name": {
        "help": "the query; 'list' shows them all",
        "choices": QUERIES,
        "metavar": "name",
    },
    "table": {"help": "the kind of table", "choices": _MERGED_TABLES},
    "job": {"help": "the streaming job", "choices": _STREAMING_JOBS},
    "kind": {
        "help": "the kind of table or streaming job",
        "choices": _MERGED_TABLES | _STREAMING_JOBS,
    },
    "data_dir": {"help": "folder with the tables as <name>.parquet"},
    "log": {"help": "Parquet ad log"},
    "trips": {"help": "Parquet trips"},
    "cars": {"help": "Parquet car register"},
    "csv": {"help": "file or folder of headerless trip CSV"},
    "train": {"help": "Parquet training ads"},
    "test": {"help": "Parquet test ads"},
    "ads": {"help": "Parquet ads to score; they need no label"},
    "flowers": {"help": "Parquet flower samples"},
    "classifier": {"help": "folder of the saved species classifier"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "folder": {"help": "folder that the job keeps its output in"},
    "output": {"help": "folder to create; it must not exist"},
    "load": {"help": "name of this load; a name that was applied before is skipped"},
    "model": {"help": "folder of the saved model (default: %(default)s)"},
    "zone": {
        "help": "time zone for hours and days, such as America/Chicago (default: UTC+03:00)"
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "files_per_batch": {"help": "most files to take in one batch", "type": int},
    "single_file": {"help": "write one file, through one task", "action": "store_true"},
    "standard_grid": {
        "help": "try only the 27 settings that suit rates per 100 views",
        "action": "store_true",
    },
}


def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> DataFrame | None:
    """Run a named query, and show its first rows or write the full result as Parquet."""
    result = QUERIES[name](spark, data_dir)
    return result.write.parquet(output) if output else result


def ad_report(spark: SparkSession, log: str, folder: str) -> DataFrame:
    """Write the standard report on the ad log."""
    return reports.build_ad_report(spark, log, folder)


def trip_report(
    spark: SparkSession, trips: str, cars: str, folder: str, *, zone: str | None = None
) -> DataFrame:
    """Write the standard report on trips and cars."""
    return reports.build_trip_report(spark, trips, cars, folder, zone or LOCAL_ZONE)


def load_events(spark: SparkSession, log: str, folder: str) -> DataFrame:
    """Load a raw ad log, partitioning valid rows by date and quarantining invalid rows."""
    return intake.load_ad_events(spark, log, folder).orderBy("date", "status")


def import_trips(spark: SparkSession, csv: str, folder: str) -> DataFrame:
    """Convert trip CSV to Parquet and quarantine malformed lines."""
    return intake.import_trip_files(spark, csv, folder).groupBy("status").count()


def export_trips(
    spark: SparkSession, trips: str, output: str, *, single_file: bool = False
) -> None:
    """Export trips losslessly as headerless CSV."""
    csv_files.write_csv(TAXI_TRIPS.read(spark, trips), output, single_file)


def build_training_sets(spark: SparkSession, log: str, folder: str) -> DataFrame:
    """Build train, test and validation sets of per-ad features from the ad log."""
    return (
        training_sets.union_splits(
            training_sets.build_training_sets(spark, log, folder)
        )
        .groupBy("split")
        .count()
    )


def train_ctr(
    spark: SparkSession,
    train: str,
    test: str,
    *,
    model: str = DEFAULT_MODEL_FOLDER,
    standard_grid: bool = False,
) -> DataFrame:
    """Tune the linear click-through model, save the best and report its error metrics."""
    return ctr_model.train_model(
        spark, train, test, model, ctr.STANDARD_GRID if standard_grid else ctr.WIDE_GRID
    )


def compare_ctr(
    spark: SparkSession, train: str, test: str, *, model: str = DEFAULT_MODEL_FOLDER
) -> DataFrame:
    """Tune linear, decision tree, random forest and gradient-boosted click-through models, and save the best."""
    return ctr_model.compare_models(spark, train, test, model)


def evaluate_ctr(
    spark: SparkSession, train: str, test: str, *, model: str = DEFAULT_MODEL_FOLDER
) -> DataFrame:
    """Evaluate a saved click-through model against a baseline that predicts the mean training CTR."""
    return ctr_model.evaluate_model(spark, train, test, model)


def predict_ctr(
    spark: SparkSession, ads: str, output: str, *, model: str = DEFAULT_MODEL_FOLDER
) -> None:
    """Score ads with a saved click-through model and write ad_id,prediction as CSV."""
    ctr_model.predict(spark, ads, output, model)


def predict_from_log(spark: SparkSession, log: str, folder: str) -> None:
    """Build feature sets from the ad log, tune a model and write its predictions."""
    ctr_model.predict_from_log(spark, log, folder)


def retrain_ctr(spark: SparkSession, log: str, folder: str) -> DataFrame:
    """Ingest new days of the ad log, retrain, and keep the better-performing model."""
    return daily_retrain.retrain_daily(AD_EVENTS.read(spark, log), folder).orderBy(
        "test_date", ascending=False
    )


def train_species(spark: SparkSession, flowers: str, classifier: str) -> DataFrame:
    """Tune the species classifier on labelled flowers, save the best and report accuracy per hyperparameter set."""
    return species_model.train_model(spark, flowers, classifier)


def predict_species(
    spark: SparkSession, classifier: str, flowers: str, output: str
) -> None:
    """Predict flower species with a saved classifier and write the results as Parquet."""
    species_model.predict(spark, classifier, flowers, output)


def merge(spark: SparkSession, table: str, load: str, log: str, folder: str) -> None:
    """Merge one load of the ad log into a stored table, exactly once."""
    is_new = _MERGED_TABLES[table](spark, folder).apply(
        load, AD_EVENTS.read(spark, log)
    )
    logger.info("Load %s %s", load, "applied" if is_new else "was applied before")


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    folder: str,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Incrementally update a table from a stream of ad events or trips."""
    _STREAMING_JOBS[job](spark, folder).follow(
        inbox, every, files_per_batch
    ).awaitTermination()


def read_table(
    spark: SparkSession, kind: str, folder: str, *, output: str | None = None
) -> DataFrame | None:
    """Show a table written by 'merge' or 'stream', or export it as plain Parquet."""
    df = (_MERGED_TABLES | _STREAMING_JOBS)[kind](spark, folder).read()
    return df.write.parquet(output) if output else df


def stream_car_models(
    spark: SparkSession,
    inbox: str,
    cars: str,
    folder: str,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update trip counts and miles per car model from a stream of trips, and show the totals."""
    job = CarModelUsage(spark, folder, TAXI_CARS.read(spark, cars))
    job.follow(inbox, every, files_per_batch).awaitTermination()
    return job.read().orderBy(desc("trips"))


def stream_predict_ctr(
    spark: SparkSession,
    inbox: str,
    folder: str,
    *,
    model: str = DEFAULT_MODEL_FOLDER,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Score a stream of ads with a saved click-through model and append the predictions as CSV."""
    CtrScoring(spark, folder, model).follow(
        inbox, every, files_per_batch
    ).awaitTermination()


_COMMANDS: Sequence[Callable[..., DataFrame | None]] = (
    query,
    ad_report,
    trip_report,
    load_events,
    import_trips,
    export_trips,
    build_training_sets,
    train_ctr,
    compare_ctr,
    evaluate_ctr,
    predict_ctr,
    predict_from_log,
    retrain_ctr,
    train_species,
    predict_species,
    merge,
    stream,
    read_table,
    stream_car_models,
    stream_predict_ctr,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from ``spark-submit`` or Spark's configuration files."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    num_rows = args.pop("rows")
    if command is None:
        print("\n".join(f"{name:34} {get_query_description(name)}" for name in QUERIES))
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyline").setLevel(logging.INFO)
    try:
        result = command(open_session(f"tallyline {command.__name__}"), **args)
    except (SchemaError, FileExistsError) as exc:
        parser.exit(1, f"{exc}\n")
    except AnalysisException as exc:
        if exc.getCondition() not in _PATH_ERROR_MESSAGES:
            raise
        parser.exit(
            1,
            _PATH_ERROR_MESSAGES[exc.getCondition()].format_map(
                exc.getMessageParameters()
            ),
        )
    if result is not None:
        result.show(num_rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyline", description="Ad, trip and model jobs on Apache Spark."
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=60,
        help="rows of a result to show (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for command in _COMMANDS:
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=parameter.default, **_ARGUMENTS[parameter.name]
                )
            else:
                subparser.add_argument(parameter.name, **_ARGUMENTS[parameter.name])
    return parser
