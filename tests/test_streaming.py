"""Test streaming jobs with restarts, replayed batches and late data."""

import os
import time
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyline.plans import ctr_model
from tallyline.queries import backfills
from tallyline.sources import files
from tallyline.sources.arrivals import read_file_stream
from tallyline.sources.tables import (
    AD_DELIVERIES,
    AD_EVENTS,
    CTR_TEST,
    CTR_TRAIN,
    TAXI_CARS,
    TAXI_TRIPS,
    SchemaError,
)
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
from tests.comparing import assert_matches_sql, assert_rows
from tests.made_up import (
    DAY,
    NOON,
    make_edge_case_tables,
    make_event,
    make_event_sequence,
    write,
)

HOUR = timedelta(hours=1)


class StreamHarness:
    """Write input files for a streaming job, restarting it from its checkpoint for each file."""

    def __init__(self, spark, root):
        self.folder = str(root / "job")
        self._spark = spark
        self._root = root
        self._numbers = count()

    def deliver(self, job, table, rows):
        write(self._root / "inbox" / f"{next(self._numbers)}.parquet", table, rows)
        return self._run(job)

    def repeat_last_batch(self, job):
        """Replay the last batch, simulating a crash between the sink write and the checkpoint commit."""
        commits_dir = self._root / "job" / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()
        return self._run(job)

    def _run(self, job):
        return job.catch_up(
            read_file_stream(self._spark, job.source, str(self._root / "inbox"))
        )


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.mark.parametrize(
    ("kind", "table", "sql"),
    [
        (DailyStats, AD_EVENTS, backfills.STREAM_ADS_DAILY_STATS_SQL),
        (HourlyPlatform, AD_EVENTS, backfills.STREAM_ADS_HOURLY_PLATFORM_SQL),
        (CampaignSpend, AD_EVENTS, backfills.STREAM_CAMPAIGN_SPEND_SQL),
        (ClickAudit, AD_EVENTS, backfills.STREAM_ADS_CLICK_AUDIT_SQL),
        (DailyLeaders, AD_EVENTS, backfills.STREAM_ADS_DAILY_LEADERS_SQL),
        (SlidingDemand, TAXI_TRIPS, backfills.STREAM_TRIPS_DEMAND_SQL),
        (CarModelUsage, TAXI_TRIPS, backfills.STREAM_TRIPS_BY_CAR_MODEL_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_replayed_batch_is_counted_once(spark, awkward_dir, feed, kind, table, sql):
    lookup_dfs = [TAXI_CARS.load(spark, awkward_dir)] if kind is CarModelUsage else []
    job = kind(spark, feed.folder, *lookup_dfs)
    rows = make_edge_case_tables()[table]
    feed.deliver(job, table, rows[300:])
    feed.repeat_last_batch(job)
    assert_matches_sql(feed.deliver(job, table, rows[:300]), sql, awkward_dir)


def test_replayed_batch_is_scored_once(spark, awkward_dir, feed, tmp_path):
    model_path = str(tmp_path / "model")
    rows = make_edge_case_tables()[CTR_TEST]
    ctr_model.save_recommended_model(spark, CTR_TRAIN.path_in(awkward_dir), model_path)
    job = CtrScoring(spark, feed.folder, model_path)
    feed.deliver(job, CTR_TEST, rows[:100])
    feed.repeat_last_batch(job)
    batch_predictions = ctr_model.predict(
        spark, CTR_TEST.path_in(awkward_dir), str(tmp_path / "batch"), model_path
    )
    assert_rows(feed.deliver(job, CTR_TEST, rows[100:]), batch_predictions)


def test_running_job_processes_new_files_with_rocksdb_state_store(spark, tmp_path):
    session = spark.newSession()
    input_dir = tmp_path / "inbox"
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    session.conf.set("spark.sql.streaming.stateStore.providerClass", provider)
    input_dir.mkdir()
    job = CampaignSpend(session, str(tmp_path / "job"))
    query = job.follow(str(input_dir), every="100 milliseconds")
    try:
        for name in ("first.parquet", "second.parquet"):
            Path(write(tmp_path / name, AD_EVENTS, [make_event()])).rename(
                input_dir / name
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read(), [(100, 2, 0.4, NOON)])


def test_rejects_input_directory_with_mismatched_schema(spark, tmp_path):
    write(tmp_path / "inbox" / "trips.parquet", TAXI_TRIPS, [{"taxi_id": 1}])
    with pytest.raises(SchemaError, match="ad_id is missing"):
        ClickAudit(spark, str(tmp_path / "job")).follow(str(tmp_path / "inbox"))


def test_new_ids_are_counted_when_batch_crashes_after_saving_state(
    spark, feed, monkeypatch
):
    def simulate_crash(*_):
        raise RuntimeError("stopped")

    job = DailyStats(spark, feed.folder)
    feed.deliver(job, AD_EVENTS, make_event_sequence(1, "v"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(files, "create_text", simulate_crash)
        feed.deliver(
            job,
            AD_EVENTS,
            [
                *make_event_sequence(1, "c"),
                *make_event_sequence(2, "v", campaign_union_id=None),
            ],
        )
    assert_rows(
        feed.deliver(
            job, AD_EVENTS, [*make_event_sequence(2, "v"), *make_event_sequence(3, "h")]
        ),
        [(DAY, 5, 3, 1, 3, 1)],
    )


def test_late_arriving_earlier_view_clears_last_flagged_ad(spark, feed):
    job = ClickAudit(spark, feed.folder)
    assert_rows(
        feed.deliver(job, AD_EVENTS, make_event_sequence(1, "c")),
        [(1, 0, 1, None, NOON, True, True)],
    )
    assert_rows(feed.deliver(job, AD_EVENTS, [make_event(time=NOON - HOUR)]), [])


def test_ad_entering_top_ten_reports_cumulative_counts(spark, feed):
    job = DailyLeaders(spark, feed.folder)
    top_ads = feed.deliver(
        job,
        AD_EVENTS,
        [row for ad_id in range(11) for row in make_event_sequence(ad_id, "vvc")],
    )
    assert {row.ad_id for row in top_ads.collect()} == set(range(10))
    expected = [
        (DAY, 10, 1, 3, 1),
        *((DAY, ad_id, ad_id + 2, 2, 1) for ad_id in range(9)),
    ]
    assert_rows(feed.deliver(job, AD_EVENTS, make_event_sequence(10, "v")), expected)


def test_closed_windows_are_published_once_and_late_events_are_stored_separately(
    spark, feed
):
    job = ClosedHours(spark, feed.folder, wait=2 * HOUR, quorum=1)
    future_time = NOON + 48 * HOUR

    def process_events_at(*event_times):
        hourly_counts = feed.deliver(
            job, AD_EVENTS, [make_event(time=event_time) for event_time in event_times]
        )
        return hourly_counts.select("hour_start", "status", "events")

    just_before_closing = NOON + 3 * HOUR - timedelta(seconds=1)
    open_windows = [(NOON + 2 * HOUR, "open", 1), (future_time, "open", 1)]
    assert_rows(
        process_events_at(NOON, just_before_closing, future_time),
        [(NOON, "open", 1), *open_windows],
    )

    open_windows.append((NOON + 3 * HOUR, "open", 1))
    assert_rows(
        process_events_at(NOON, NOON + 3 * HOUR),
        [(NOON, "published", 2), *open_windows],
    )
    feed.repeat_last_batch(job)

    expected = [
        (NOON, "published", 2),
        (NOON, "late", 1),
        (NOON + HOUR, "open", 1),
        *open_windows,
    ]
    assert_rows(process_events_at(NOON, NOON + HOUR), expected)
    assert_rows(
        feed.repeat_last_batch(job).select("hour_start", "status", "events"), expected
    )
    assert_rows(job.late_events(), [make_event().values()])


def test_future_outliers_do_not_close_windows_and_partial_counts_are_not_rewritten(
    spark, feed
):
    job = ClosedHours(spark, feed.folder, wait=2 * HOUR)
    year = timedelta(365)
    future_event = make_event(date=DAY + year, time=NOON + year)
    feed.deliver(job, AD_EVENTS, [*[make_event()] * 10, future_event])
    partial_files = set(Path(feed.folder).glob("partial/**/*.parquet"))
    feed.deliver(job, AD_EVENTS, [future_event])
    hourly_counts = feed.deliver(
        job, AD_EVENTS, [make_event(), make_event(time=NOON + 3 * HOUR)] * 10
    )
    expected = [
        (NOON, "published", 20),
        (NOON + 3 * HOUR, "open", 10),
        (NOON + year, "open", 2),
    ]
    assert_rows(hourly_counts.select("hour_start", "status", "events"), expected)
    assert len(partial_files) == 2 and all(path.exists() for path in partial_files)


def test_hourly_events_are_counted_once_after_crash_between_write_and_progress_commit(
    spark, feed, monkeypatch
):
    def simulate_crash(*_):
        raise RuntimeError("stopped")

    job = ClosedHours(spark, feed.folder, wait=HOUR, quorum=1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(files, "create_text", simulate_crash)
        feed.deliver(job, AD_EVENTS, [make_event(), make_event(time=NOON + 2 * HOUR)])
    hourly_counts = feed.deliver(job, AD_EVENTS, [make_event(time=NOON + 2 * HOUR)])
    assert_rows(
        hourly_counts.select("hour_start", "status", "events"),
        [(NOON, "published", 1), (NOON + 2 * HOUR, "open", 2)],
    )


def test_closed_hours_query_uses_one_checkpoint_for_all_loads(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        backfills, "scratch_folder", lambda _, purpose: str(tmp_path / purpose)
    )
    hourly_counts = backfills.stream_ads_closed_hours(spark, awkward_dir)
    assert sorted(
        path.name for path in tmp_path.glob("closed-hours/checkpoint/commits/[0-9]")
    ) == ["0", "1", "2"]
    assert_matches_sql(
        hourly_counts, backfills.STREAM_ADS_CLOSED_HOURS_SQL, awkward_dir
    )


def test_file_with_old_modification_time_is_processed_once(spark, feed, tmp_path):
    job = CampaignSpend(spark, feed.folder)
    month_ago = time.time() - timedelta(30).total_seconds()
    feed.deliver(job, AD_EVENTS, [make_event()])
    os.utime(
        write(tmp_path / "inbox" / "old.parquet", AD_EVENTS, [make_event()] * 50),
        (month_ago, month_ago),
    )
    for expected_count in (52, 53):
        assert (
            feed.deliver(job, AD_EVENTS, [make_event()]).first().events
            == expected_count
        )


def make_delivery(delivery_id, event_id, offset_hours, **overrides):
    return {
        "delivery_id": delivery_id,
        "event_id": event_id,
        "arrival_time": NOON + offset_hours * HOUR,
        **make_event(**overrides),
    }


def test_deduplication_keeps_first_delivery_across_restarts_and_replays(spark, feed):
    job = IngestOnce(spark, feed.folder)
    first_batch = [
        make_delivery(1, 7, 1),
        make_delivery(3, 7, 0),
        make_delivery(2, 7, 0, ad_cost=1.0),
        make_delivery(4, 8, 0),
        make_delivery(5, None, 0),
    ]
    later_batch = [
        make_delivery(6, 7, 9000),
        make_delivery(0, 8, -1),
        make_delivery(7, None, 0),
        make_delivery(8, 9, 9000),
    ]
    for rows in (first_batch, later_batch):
        feed.deliver(job, AD_DELIVERIES, rows)
        feed.repeat_last_batch(job)
    accepted_ids = {2, 4, 5, 7, 8}
    assert_rows(
        job.read(),
        [
            row.values()
            for row in first_batch + later_batch
            if row["delivery_id"] in accepted_ids
        ],
    )
    assert_rows(
        job.resent(),
        [
            row.values()
            for row in first_batch + later_batch
            if row["delivery_id"] not in accepted_ids
        ],
    )
    assert AD_EVENTS.read(spark, f"{feed.folder}/log").count() == len(accepted_ids)


def test_ingest_handles_null_ids_duplicate_ids_and_empty_files(spark, feed):
    job = IngestOnce(spark, feed.folder)
    accepted = [
        *[make_delivery(1, 7, 0)] * 2,
        make_delivery(1, 7, 5, ad_cost=None),
        *[make_delivery(None, None, 0)] * 2,
    ]
    resent = [*[make_delivery(2, 7, 1)] * 2, make_delivery(None, 8, 0)]
    later_batch = [make_delivery(1, 7, 0), make_delivery(3, 8, 9)]
    for rows in (accepted + resent, [], later_batch):
        feed.deliver(job, AD_DELIVERIES, rows)
    assert_rows(job.read(), [row.values() for row in accepted])
    assert_rows(job.resent(), [row.values() for row in resent + later_batch])


def test_ingest_reuses_shuffles_for_both_outputs(spark, tmp_path):
    session = spark.newSession()
    tracker = spark.sparkContext.statusTracker()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    write(
        tmp_path / "inbox" / "0.parquet",
        AD_DELIVERIES,
        [make_delivery(i, i % 40, 0) for i in range(50)],
    )
    job = IngestOnce(session, str(tmp_path / "job"))
    query = job.follow(str(tmp_path / "inbox"))
    query.awaitTermination()
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    executed_stages = {
        stage_id
        for job_info in job_infos
        for stage_id in job_info.stageIds
        if tracker.getStageInfo(stage_id).numCompletedTasks
    }
    # One shuffle by event id, one by delivery id, and the two writes.
    assert len(executed_stages) == 4
    assert (job.read().count(), job.resent().count()) == (40, 10)
