"""Tests for the command-line interface."""

import pandas as pd
import pytest

from tallyline.cli import main
from tallyline.ml.models import load_model
from tallyline.queries.catalog import QUERIES
from tallyline.sources.tables import AD_EVENTS, TAXI_CARS, TAXI_TRIPS
from tests.made_up import make_event_sequence, write


@pytest.mark.parametrize(
    "command",
    [
        "build-training-sets",
        "train-ctr",
        "predict-ctr",
        "predict-from-log",
        "train-species",
        "predict-species",
    ],
)
def test_jobs_require_both_path_arguments(command, capsys):
    with pytest.raises(SystemExit, match="2"):
        main([command, "only-one"])
    assert "arguments are required" in capsys.readouterr().err


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_schema_mismatch_exits_with_clear_error(spark, awkward_dir, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["ad-report", TAXI_TRIPS.path_in(awkward_dir), str(tmp_path)])
    assert "column ad_id is missing" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("trips", "message"),
    [("taxi_trips.parquet", "exists already"), ("gone", "does not exist")],
)
def test_invalid_path_exits_with_clear_error(
    spark, awkward_dir, tmp_path, capsys, trips, message
):
    with pytest.raises(SystemExit, match="1"):
        main(["export-trips", f"{awkward_dir}/{trips}", str(tmp_path)])
    assert capsys.readouterr().err.endswith(f"{message}\n")


def test_query_prints_or_writes_results(spark, awkward_dir, tmp_path, capsys):
    main(["query", "cars_by_make", awkward_dir])
    assert "Avo" in capsys.readouterr().out
    main(["query", "cars_by_make", awkward_dir, "--output", str(tmp_path / "makes")])
    assert (
        pd.read_parquet(tmp_path / "makes").cars.sum()
        == TAXI_CARS.load(spark, awkward_dir).count()
    )


def test_ctr_pipeline_runs_end_to_end(spark, sample_dir, tmp_path):
    model_args = ["--model", f"{tmp_path}/model"]
    main(["build-training-sets", AD_EVENTS.path_in(sample_dir), str(tmp_path)])
    main(["train-ctr", f"{tmp_path}/train", f"{tmp_path}/test", *model_args])
    main(
        ["predict-ctr", f"{tmp_path}/validate", f"{tmp_path}/predictions", *model_args]
    )
    predictions = pd.concat(
        pd.read_csv(path, header=None)
        for path in (tmp_path / "predictions").glob("*.csv")
    )
    assert sorted(predictions[0]) == sorted(
        pd.read_parquet(tmp_path / "validate").ad_id
    )
    assert (
        load_model(f"{tmp_path}/model").stages[-1].coefficients.numNonzeros()
        and predictions[1].nunique() > 1
    )


def test_read_table_exports_merged_and_streamed_tables_as_parquet(spark, tmp_path):
    log_path = write(
        tmp_path / "inbox" / "day.parquet", AD_EVENTS, make_event_sequence(1, "vvc")
    )
    for _ in range(2):
        main(["merge", "revenue", "day", log_path, f"{tmp_path}/revenue"])
        main(["stream", "campaign-spend", f"{tmp_path}/inbox", f"{tmp_path}/spend"])
    main(
        [
            "read-table",
            "revenue",
            f"{tmp_path}/revenue",
            "--output",
            f"{tmp_path}/revenue-now",
        ]
    )
    main(
        [
            "read-table",
            "campaign-spend",
            f"{tmp_path}/spend",
            "--output",
            f"{tmp_path}/spend-now",
        ]
    )
    assert list(pd.read_parquet(tmp_path / "revenue-now").events) == [3]
    assert list(pd.read_parquet(tmp_path / "spend-now").spend) == [0.4]
