"""Test that loads are merged exactly once, regardless of where a run fails."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyline.plans.incremental import AdFeatureTable, EventDayRevenue
from tallyline.session import create_summary_df
from tallyline.sources import files, merge_table
from tallyline.sources.merge_table import MergeOnReadTable, PartitionedTable
from tallyline.sources.parquet import store
from tallyline.sources.tables import AD_EVENTS
from tests.comparing import assert_rows
from tests.made_up import DAY, NOON, make_event, make_df, make_event_sequence

SCHEMA = "name string, total bigint, part int"


class SimulatedCrash(Exception):
    """Raised to simulate a process crash at a fault injection point."""


def stop(*_):
    raise SimulatedCrash


def list_data_files(root):
    return set(root.glob("data/**/*.parquet"))


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(
        spark, str(tmp_path), SCHEMA, keys=["name"], partition_by="part"
    )


@pytest.fixture
def layered(spark, tmp_path):
    return MergeOnReadTable(
        spark, str(tmp_path), SCHEMA, ["name", "part"], [F.sum("total").alias("total")]
    )


def add(spark, table, load_id, rows):
    rows = create_summary_df(spark, rows, SCHEMA).coalesce(1)
    if isinstance(table, MergeOnReadTable):
        return table.add(load_id, rows)
    return table.accumulate(load_id, rows, [F.sum("total").alias("total")])


@pytest.mark.parametrize("kind", ["table", "layered"])
@pytest.mark.parametrize("resumed_with", [["second", "third"], ["third", "second"]])
@pytest.mark.parametrize(
    "point", ["before the last load's record", "during the write", "before the commit"]
)
def test_interrupted_load_is_applied_exactly_once_on_retry(
    spark, request, monkeypatch, kind, point, resumed_with
):
    def crash_after_partial_write(df, *args, **options):
        store(df.limit(1), *args, **options)
        stop()

    table = request.getfixturevalue(kind)
    loads = {
        "first": [("a", 1, 1), ("b", 2, 1)],
        "second": [("a", 10, 1), (None, 20, 2)],
        "third": [(None, 300, 2)],
    }
    add(spark, table, "first", loads["first"])
    faults = {
        "before the last load's record": (files, "touch", stop),
        "during the write": (merge_table, "store", crash_after_partial_write),
        "before the commit": (files, "create_text", stop),
    }
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*faults[point])
        add(spark, table, "second", loads["second"])
    snapshot_after_crash = table.read()
    assert [
        add(spark, table, load_id, loads[load_id])
        for load_id in [*resumed_with, *loads]
    ] == [True] * 2 + [False] * 3
    assert_rows(snapshot_after_crash, loads["first"])
    assert_rows(table.read(), [("a", 11, 1), ("b", 2, 1), (None, 320, 2)])
    assert table.applied_loads() == ["first", "second", "third"]


def test_small_loads_are_written_once_and_compacted_without_rewriting_large_layer(
    spark, layered, tmp_path
):
    add(spark, layered, "large", [(str(i), 1, 0) for i in range(1000)])
    large_layer_files = list_data_files(tmp_path)
    add(spark, layered, "small 0", [("7", 1, 0)])
    assert (
        spark.read.parquet(
            *map(str, list_data_files(tmp_path) - large_layer_files)
        ).count()
        == 1
    )

    for i in range(1, 4):
        add(spark, layered, f"small {i}", [("7", 1, 0)])
    active_files = set(layered.read().inputFiles())
    assert (
        len(active_files) == 2
        and {path.as_uri() for path in large_layer_files} < active_files
    )
    assert len(layered.unused_folders()) == 4
    assert_rows(layered.read().groupBy("total").count(), [(1, 999), (5, 1)])


def test_latest_layer_overrides_values_including_nulls_before_and_after_compaction(
    spark, tmp_path
):
    table = MergeOnReadTable(spark, str(tmp_path), SCHEMA, ["name"])
    for i in range(6):
        rows = [(None, i, None if i % 2 else i)]
        add(spark, table, str(i), rows)
        assert_rows(table.read(), rows)


def test_upsert_matches_null_keys_and_can_empty_a_partition(spark, table):
    def upsert(load_id, rows):
        table.upsert(
            load_id,
            create_summary_df(spark, rows, SCHEMA),
            keep=lambda merged_df: merged_df.filter("total > 0"),
        )

    upsert("_odd/name: 1", [("a", 1, 1), (None, 2, 1), ("c", 3, 2)])
    upsert("..", [(None, 5, 1), ("c", 0, 2)])
    assert_rows(table.read(), [("a", 1, 1), (None, 5, 1)])
    assert table.applied_loads() == ["..", "_odd/name: 1"]


def test_rejects_load_with_null_partition_values(spark, table):
    with pytest.raises(ValueError, match="without a part"):
        add(spark, table, "first", [("a", 1, None)])
    assert table.applied_loads() == []


def test_feature_load_is_idempotent(spark, tmp_path):
    early_events = make_event_sequence(1, "vvvc")
    late_events = make_event_sequence(1, "v", date=DAY + timedelta(2), ad_cost=300.0)
    applied = [
        AdFeatureTable(spark, str(tmp_path)).apply(
            load_id, make_df(spark, AD_EVENTS, rows)
        )
        for load_id, rows in [
            ("early", early_events),
            ("late", late_events),
            ("early", early_events),
        ]
    ]
    assert applied == [True, True, False]
    assert_rows(
        AdFeatureTable(spark, str(tmp_path)).read(),
        [(1, "CPM", 1000, 0, 1, 0, 300.0, 2, 0.25)],
    )


def test_late_event_rewrites_only_its_event_date_partition(spark, tmp_path):
    revenue = EventDayRevenue(spark, str(tmp_path))
    one_day = timedelta(1)
    revenue.apply(
        "on time",
        make_df(
            spark,
            AD_EVENTS,
            [make_event(), make_event(date=DAY + one_day, time=NOON + one_day)],
        ),
    )
    files_before = set(revenue.read().inputFiles())
    revenue.apply(
        "late",
        make_df(spark, AD_EVENTS, [make_event(date=DAY + 3 * one_day, ad_cost=50.0)]),
    )
    (unchanged_file,) = files_before & set(revenue.read().inputFiles())
    assert str(DAY + one_day) in unchanged_file and len(list_data_files(tmp_path)) == 3
    assert_rows(
        revenue.read(),
        [
            (DAY, 2, 0.25, 1, 0.05, DAY + 3 * one_day),
            (DAY + one_day, 1, 0.2, 0, 0.0, DAY + one_day),
        ],
    )
