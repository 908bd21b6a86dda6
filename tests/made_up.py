"""Test data builders. All rows, including the malformed text, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyline.sources import tables
from tallyline.sources.tables import Table

NAN = float("nan")
DAY = date(2019, 4, 4)
NOON = datetime(2019, 4, 4, 12)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "Cash ",
    "cash",
    'Account, "corporate"',
    "back\\slash\\",
    '""',
    "two\nlines",
    "carriage\rreturn\r\n",
    "Pr\u00e9pay\u00e9",
    "Pre\u0301paye\u0301",
    "\uff21",
    "\U0001f695",
    "null",
    "#hash",
    "long, " * 2000,
]

Rows = Sequence[Mapping[str, object]]


def make_event(**overrides: object) -> dict[str, object]:
    """Build a default CPM ad view event with the given column overrides."""
    return {
        "date": DAY,
        "time": NOON,
        "event": "view",
        "platform": "web",
        "ad_id": 1,
        "client_union_id": 10,
        "campaign_union_id": 100,
        "ad_cost_type": "CPM",
        "ad_cost": 200.0,
        "has_video": 0,
        "target_audience_count": Decimal(1000),
        **overrides,
    }


def make_event_sequence(
    ad_id: int, letters: str, **overrides: object
) -> list[dict[str, object]]:
    """Build one ad event per letter, one second apart: ``v`` is a view, ``c`` a click and ``h`` a hide."""
    event_types = {"v": "view", "c": "click", "h": "hide"}
    return [
        make_event(
            **{
                "ad_id": ad_id,
                "event": event_types[letter],
                "time": NOON + timedelta(seconds=offset),
                **overrides,
            }
        )
        for offset, letter in enumerate(letters)
    ]


def make_df(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    """Create a DataFrame with the table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def write(path: Path, table: Table, rows: Rows) -> str:
    """Write the rows as one Parquet file, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)
    return str(path)


def write_tables(data_dir: Path, rows_by_table: Mapping[Table, Rows]) -> str:
    """Write each table as Parquet under ``data_dir``, and return the directory path."""
    for table, rows in rows_by_table.items():
        write(Path(table.path_in(str(data_dir))), table, rows)
    return str(data_dir)


def make_edge_case_tables() -> dict[Table, Rows]:
    """Generate deterministic edge-case rows for each table."""
    rng = random.Random(7)
    return {
        tables.AD_EVENTS: _add_duplicates(
            rng, [_generate_event(rng) for _ in range(700)]
        ),
        tables.TAXI_TRIPS: _add_duplicates(
            rng, [_generate_trip(rng) for _ in range(400)]
        ),
        tables.TAXI_CARS: _add_duplicates(rng, [_generate_car(rng) for _ in range(40)]),
        tables.CTR_TRAIN: _add_duplicates(
            rng, [_generate_labelled_ad(rng) for _ in range(600)]
        ),
        tables.CTR_TEST: _add_duplicates(
            rng, [_generate_labelled_ad(rng) for _ in range(200)]
        ),
        tables.REGRESSION_SAMPLES: [
            _generate_regression_sample(rng, sample_id) for sample_id in range(200)
        ],
        tables.WINE_SAMPLES: [
            _generate_wine(rng, sample_id) for sample_id in range(150)
        ],
        tables.FLOWER_SAMPLES: [
            _generate_flower(rng, sample_id) for sample_id in range(400)
        ],
        tables.AD_DELIVERIES: [
            _generate_delivery(rng, delivery_id) for delivery_id in range(300)
        ],
    }


def _to_arrow_table(table: Table, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def _add_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _sample_skewed_key(
    rng: random.Random, hot_key: int, other_keys: Sequence
) -> int | None:
    return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)


def _inject_missing(rng: random.Random, value: object) -> object:
    if rng.random() > 0.015:
        return value
    return rng.choice([None, NAN]) if isinstance(value, float) else None


def _generate_event(rng: random.Random) -> dict[str, object]:
    event_time = datetime(2019, 4, 2) + timedelta(
        hours=3 * rng.randrange(48), seconds=rng.choice([0, -1])
    )
    return {
        "date": (
            event_time + timedelta(hours=3, days=rng.choice([0] * 9 + [1, 3, -2]))
        ).date(),
        "time": event_time,
        "event": rng.choice(
            ["view"] * 9 + ["click"] * 6 + ["View", "click ", "hide", "", None]
        ),
        "platform": rng.choice(
            ["android", "android", "ios", "web", "iOS", "", " web", None]
        ),
        "ad_id": _sample_skewed_key(rng, 5_000_000_000, [-3, 0, 2**62, *range(1, 70)]),
        "client_union_id": rng.choice([1, 1, 2, None]),
        "campaign_union_id": _sample_skewed_key(rng, 2**40, [-1, 0, 7, 8, None]),
        "ad_cost_type": rng.choice(["CPC"] * 3 + ["CPM"] * 4 + ["cpm", "", None]),
        "ad_cost": rng.choice(
            [0.01, 0.1, 1.005, 5.0, 19.99, 244.27, 1 / 3, 0.0, -12.35, None]
        ),
        "has_video": rng.choice([0, 0, 0, 1, 1, -1, None]),
        "target_audience_count": rng.choice(
            [Decimal(0), Decimal(500), Decimal(9_999_999_999), None]
        ),
    }


def _generate_delivery(rng: random.Random, delivery_id: int) -> dict[str, object]:
    return {
        "delivery_id": delivery_id,
        "event_id": _sample_skewed_key(rng, 2**40, [None] * 10 + list(range(-1, 90))),
        "arrival_time": NOON + timedelta(hours=6 * rng.randrange(25)),
        **_generate_event(rng),
    }


def _generate_trip(rng: random.Random) -> dict[str, object]:
    # This range spans the daylight saving gap on 2016-03-13 in the test session's time zone.
    start = datetime(2016, 3, 12) + timedelta(
        minutes=15 * rng.randrange(280), microseconds=rng.choice([0, -1])
    )
    trip = {
        "taxi_id": _sample_skewed_key(rng, 2**35, range(-1, 14)),
        "trip_start_timestamp": start,
        "trip_end_timestamp": start + timedelta(minutes=rng.choice([-5, 0, 20, 600])),
        "trip_seconds": rng.choice([0, 60, 900, 2**31 - 1, rng.randrange(4000)]),
        "trip_miles": rng.choice([0.0, 0.1, 250.0, round(rng.uniform(0, 30), 2)]),
        "fare": rng.choice([3.25, 1e-7, 1.2345678901234567e21]),
        "tips": rng.choice([0.0, 0.1, 0.2, -1.5, 7.77]),
        "trip_total": rng.choice([0.0, -20.5, round(rng.uniform(3, 90), 2)]),
        "payment_type": rng.choice(
            ["Cash"] * 10 + ["Credit Card"] * 5 + EDGE_CASE_STRINGS
        ),
    }
    return {
        name: None if rng.random() < 0.07 else value for name, value in trip.items()
    }


def _generate_car(rng: random.Random) -> dict[str, object]:
    models = [
        "Avo X7 1.6",
        "Avo 007",
        "avo 350e",
        "Avo",
        " Avo",
        "Avo\u00a0Z",
        "Bel\tA",
        "Žor \u0663",
        "",
        None,
    ]
    return {
        "taxi_id": _sample_skewed_key(rng, 2**35, [None, *range(5, 20)]),
        "car_model": rng.choice(models),
    }


def _generate_labelled_ad(rng: random.Random) -> dict[str, object]:
    has_video = rng.randrange(2)
    is_cpc = rng.randrange(2)
    day_count = rng.randrange(28)
    ad = {
        "target_audience_count": Decimal(
            _sample_skewed_key(rng, 50_000, range(100, 2_000_000))
        ),
        "has_video": has_video,
        "is_cpm": 0 if rng.random() < 0.02 else 1 - is_cpc,
        "is_cpc": is_cpc,
        "ad_cost": round(rng.uniform(5, 400), 2),
        "day_count": day_count,
        "ctr": 4
        + 3 * has_video
        + 2 * is_cpc
        + 2 * has_video * is_cpc
        - 0.1 * day_count
        + rng.gauss(0, 0.4),
    }
    features = {name: _inject_missing(rng, value) for name, value in ad.items()}
    return {"ad_id": _sample_skewed_key(rng, 2**33, range(10_000)), **features}


def _generate_regression_sample(
    rng: random.Random, sample_id: int
) -> dict[str, object]:
    values = [
        0.1,
        1e9 + rng.gauss(0, 1),
        *(rng.gauss(0, 10**power) for power in range(-3, 5)),
    ]
    label = 3 * (values[1] - 1e9) - 2 * values[5] + 0.0004 * values[9] + rng.gauss(0, 1)
    features = rng.choice(
        [[_inject_missing(rng, value) for value in values]] * 30
        + [None, [], values[:9]]
    )
    return {
        "sample_id": sample_id,
        "label": _inject_missing(rng, label),
        "features": features,
    }


def _generate_wine(rng: random.Random, sample_id: int) -> dict[str, object]:
    segment = rng.choice([1, 2, 5])
    measurements = {
        name: round(rng.gauss(segment, 1.2), 1) for name in tables.WINE_MEASUREMENTS
    }
    if sample_id == 0:
        return {"sample_id": sample_id, **measurements, "customer_segment": 9}
    if sample_id % 10 == 0:
        return {
            "sample_id": sample_id,
            **dict.fromkeys(measurements, 2.0),
            "customer_segment": rng.choice([2, None]),
        }
    measurements = {
        name: _inject_missing(rng, value) for name, value in measurements.items()
    }
    return {"sample_id": sample_id, **measurements, "customer_segment": segment}


def _generate_flower(rng: random.Random, sample_id: int) -> dict[str, object]:
    mean_size, species = rng.choice(
        [(10, "alba"), (10, "alba"), (20, "brava"), (30, "cara")]
    )
    if sample_id % 20 == 0:
        species = EDGE_CASE_STRINGS[sample_id // 20 % len(EDGE_CASE_STRINGS)]
    measurements = {
        name: _inject_missing(rng, round(rng.gauss(mean_size, 3), 1))
        for name in tables.FLOWER_MEASUREMENTS
    }
    return {"sample_id": sample_id, **measurements, "species": species}
