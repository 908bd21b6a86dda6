"""Tests for catalog queries on a small synthetic dataset against hand-computed results.

Ad event log, where DAY is April 4 and NEXT_DAY is April 5:

    ad 1  client 10, campaign 100, CPM 200, web         DAY: view view click    NEXT_DAY: view view view view click
    ad 2  client 10, campaign 100, CPC 1.5, ios, video  DAY: click view         NEXT_DAY: click, plus a duplicate row
    ad 3  null client, campaign, cost and platform      DAY: hide click
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyline.queries.catalog import QUERIES
from tallyline.sources.tables import AD_EVENTS, FLOWER_SAMPLES, TAXI_CARS, TAXI_TRIPS
from tests.comparing import assert_rows
from tests.made_up import DAY, make_event_sequence, write_tables

NEXT_DAY = DAY + timedelta(1)

CPC_ATTRIBUTES = {
    "ad_cost_type": "CPC",
    "ad_cost": 1.5,
    "platform": "ios",
    "has_video": 1,
}
NULL_ATTRIBUTES = dict.fromkeys(
    [
        "client_union_id",
        "campaign_union_id",
        "ad_cost_type",
        "ad_cost",
        "platform",
        "has_video",
    ]
)
EVENTS = [
    *make_event_sequence(1, "vvc"),
    *make_event_sequence(1, "vvvvc", date=NEXT_DAY),
    *make_event_sequence(2, "cv", **CPC_ATTRIBUTES),
    *make_event_sequence(2, "c", date=NEXT_DAY, **CPC_ATTRIBUTES) * 2,
    *make_event_sequence(3, "hc", **NULL_ATTRIBUTES),
]

MORNING = datetime(2016, 1, 1, 4)
LATE = datetime(2016, 1, 1, 22)
TRIPS = [
    (1, MORNING, MORNING, 600, 1000.0, 9.0, 1.0, 10.0, "Cash"),
    (1, MORNING, LATE, 900, 2.0, 18.0, 2.0, 20.0, "Cash"),
    (2, LATE, MORNING, 900, 2.0, None, 1.0, None, "Cash"),
    (3, MORNING, None, 60, 0.0, -5.0, 9.0, -6.0, "cash"),
    (None, None, LATE, 900, None, 36.0, None, 36.0, None),
]
CARS = [(1, "Avo X"), (1, "Avo Y"), (2, "Bel"), (4, "Bel"), (None, None)]
SPECIES = ["b", "b", "a", "B", None]

EXPECTED_RESULTS = {
    "client_daily_billing": [
        (10, DAY, 1.5, 0.4, 1.9, 1.9),
        (10, NEXT_DAY, 3.0, 0.8, 3.8, 5.7),
        (None, DAY, 0.0, 0.0, 0.0, 0.0),
    ],
    "campaign_performance": [
        (100, 2, 7, 5, 5 / 7, 5.7, 1.14, DAY, NEXT_DAY),
        (None, 1, 0, 1, None, 0.0, 0.0, DAY, DAY),
    ],
    "ads_log_report": [
        (14, DAY, 1, 0.33333, 0.33333, None, 0.33333, 2, NEXT_DAY, DAY, "web", 1)
    ],
    "ads_spike_attribution": [
        (1, 2, 1, 4, 1, 2, 2.0),
        (2, 1, 1, 0, 2, 0, 0.0),
        (3, 0, 1, 0, 0, -1, -1.0),
    ],
    "ads_top_ad_days": [
        (1, NEXT_DAY, 4, 1),
        (1, DAY, 2, 1),
        (2, DAY, 1, 1),
        (2, NEXT_DAY, 0, 2),
        (3, DAY, 0, 1),
    ],
    "ads_platform_stats": [("web", 6, 2), ("ios", 1, 3), (None, 0, 1)],
    "ads_excess_clicks_by_day_platform": [(2, DAY, "ios", -2), (3, DAY, None, -1)],
    "ads_excess_clicks_by_cost_type": [(2, "CPC"), (3, None)],
    "ads_excess_clicks_by_video": [(2, 1), (3, None)],
    "ads_excess_clicks_by_attribute": [
        ("campaign_union_id", 2, 100, None, None, 1, 3),
        ("ad_cost", 2, None, 1.5, None, 1, 3),
        ("target_audience_count", 2, None, None, Decimal(1000), 1, 3),
        ("campaign_union_id", 3, None, None, None, 0, 1),
        ("ad_cost", 3, None, None, None, 0, 1),
        ("target_audience_count", 3, None, None, Decimal(1000), 0, 1),
    ],
    "ads_excess_click_patterns": [
        ("platform", "web", 1, 0, 0.0),
        ("platform", "ios", 1, 1, 1.0),
        ("platform", None, 1, 1, 1.0),
        ("ad_cost_type", "CPM", 1, 0, 0.0),
        ("ad_cost_type", "CPC", 1, 1, 1.0),
        ("ad_cost_type", None, 1, 1, 1.0),
        ("has_video", "0", 1, 0, 0.0),
        ("has_video", "1", 1, 1, 1.0),
        ("has_video", None, 1, 1, 1.0),
    ],
    "ads_repeated_events": [(DAY, 7, 0, 0, 0, 0.0), (NEXT_DAY, 7, 1, 0, 1, 1.5)],
    "ads_reporting_lag": [(DAY, 0, 7, 3, 1.0), (NEXT_DAY, 1, 7, 2, 1.0)],
    "trips_describe": [
        ("trip_miles", 4, 251.0, (748_004 / 3) ** 0.5, 0.0, 1000.0),
        ("trip_total", 4, 15.0, (932 / 3) ** 0.5, -6.0, 36.0),
    ],
    "trips_quality_audit": [
        ("no_taxi", 1, 0.2),
        ("missing_time", 2, 0.4),
        ("missing_measure", 2, 0.4),
        ("ends_before_start", 1, 0.2),
        ("no_distance", 1, 0.2),
        ("too_fast", 1, 0.2),
        ("total_not_positive", 1, 0.2),
    ],
    "trips_by_payment_type": [("cash", 1), (None, 1), ("Cash", 3)],
    "trips_mean_cash_total": [(15.0,)],
    "trips_longest": [TRIPS[1]],
    "trips_by_hour": [(7, 3, 1), (1, 1, 0), (None, 1, None)],
    "trips_top_taxis": [(1, 2), (2, 1), (3, 1)],
    "taxis_mean_revenue": [(12.0,)],
    "car_make_earnings": [("Avo", 1, 2, 30.0, 30.0), ("Bel", 1, 1, None, None)],
    "taxi_driver_summary": [
        (1, 2, 1002.0, 30.0, 3.0, 1, 2, "Avo X"),
        (2, 1, 2.0, None, 1.0, 1, 1, "Bel"),
        (3, 1, 0.0, -6.0, 9.0, 1, 0, None),
        (4, 0, None, None, None, 0, 1, "Bel"),
    ],
    # With nulls treated as 0, the sum of products of deviations is -2008; the sums of squares are 798,404.8 and 1112.
    "trips_report": [
        (
            5,
            -0.06739,
            -502.0,
            251.0,
            "cash",
            1,
            15.0,
            1,
            2.0,
            12.0,
            3,
            3,
            3,
            date(2016, 1, 1),
            "Avo",
            "Avo X",
        )
    ],
    "index_species_labels": [
        (0, "b", 0),
        (1, "b", 0),
        (2, "a", 2),
        (3, "B", 1),
        (4, None, None),
    ],
    "distinct_category_values": [
        *(("payment_type", value) for value in ("Cash", "cash", None)),
        *(("event", value) for value in ("view", "click", "hide")),
        *(("platform", value) for value in ("web", "ios", None)),
        *(("ad_cost_type", value) for value in ("CPM", "CPC", None)),
    ],
}
ORDERED_QUERIES = {
    "ads_top_ad_days",
    "ads_platform_stats",
    "trips_by_payment_type",
    "trips_by_hour",
    "trips_top_taxis",
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    tables = {
        AD_EVENTS: EVENTS,
        TAXI_TRIPS: [dict(zip(TAXI_TRIPS.schema.names, trip)) for trip in TRIPS],
        TAXI_CARS: [dict(zip(TAXI_CARS.schema.names, car)) for car in CARS],
        FLOWER_SAMPLES: [
            {"sample_id": sample_id, "species": species}
            for sample_id, species in enumerate(SPECIES)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_expected_result(spark, worked_dir, name):
    assert_rows(
        QUERIES[name](spark, worked_dir),
        EXPECTED_RESULTS[name],
        ordered=name in ORDERED_QUERIES,
    )
