"""Tests for lossless CSV export and for importing potentially malformed CSV."""

import csv
import random
import re
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from tallyline.plans.intake import import_trip_files
from tallyline.queries import taxis
from tallyline.sources import csv_files, csv_lines
from tallyline.sources.tables import TAXI_TRIPS, TRIP_CSV_LINES
from tests.comparing import assert_rows, connect_duckdb
from tests.made_up import EDGE_CASE_STRINGS, make_df

VALID_RECORD = {
    "taxi_id": "7",
    "trip_start_timestamp": "2016-04-01T08:15:00.000+03:00",
    "trip_end_timestamp": "2016-04-01T05:30:00.000Z",
    "trip_seconds": "900",
    "trip_miles": "2.5",
    "fare": "9",
    "tips": "0.0",
    "trip_total": "-9.25",
    "payment_type": "Cash",
}

# Synthetic field values, many of them deliberately malformed.
VALID_FIELD_CASES = [
    ("taxi_id", "-9223372036854775808", -(2**63)),
    ("taxi_id", '"007"', 7),
    ("taxi_id", "", None),
    ("trip_seconds", "2147483647", 2**31 - 1),
    ("trip_miles", '""', None),
    (
        "trip_start_timestamp",
        "2016-02-29T23:59:59.999-05:30",
        datetime(2016, 3, 1, 5, 29, 59, 999_000),
    ),
    (
        "trip_start_timestamp",
        "2016-01-01T00:00:00.000-00:45",
        datetime(2016, 1, 1, 0, 45),
    ),
    (
        "trip_start_timestamp",
        "2016-01-01T00:00:00.000+23:00",
        datetime(2015, 12, 31, 1),
    ),
    ("trip_start_timestamp", "2016-03-13T02:30:00.000Z", datetime(2016, 3, 13, 2, 30)),
    ("payment_type", '"Account, ""corporate"""', 'Account, "corporate"'),
    ("payment_type", '"back\\"', "back\\"),
    ("payment_type", ' 5" card ', ' 5" card '),
    ("payment_type", '""', None),
    ("payment_type", '"' + '"",' * 50_000 + '"', '",' * 50_000),
]
INVALID_FIELD_VALUES = {
    "taxi_id": ["9223372036854775808", "+7", " 7", "7.0", "-", "\u0663", "7\n"],
    "trip_seconds": ["2147483648"],
    "trip_miles": ["1e3", "NaN", ".5", "5.", '"2,5"', "n/a", "1.5d", "9" * 400],
    "trip_start_timestamp": [
        "2016-02-30T08:15:00.000Z",
        "2016-04-01T24:00:00.000Z",
        "2016-04-01T08:15:60.000Z",
        "2016-04-01T08:15:00.000",
        "2016-04-01 08:15:00.000Z",
        "2016-04-01T08:15:00Z",
        "2016-04-01T08:15:00.000+03:60",
    ],
}
MALFORMED_LAST_FIELDS = ["Cash,", '"open', '"closed"early', '"a""', '"', '"a",b']


def make_csv_line(**overrides):
    return ",".join({**VALID_RECORD, **overrides}.values())


def parse_with_spark(spark, lines):
    rows = [
        {"line_id": line_id, "file_name": "a.csv", "line": line}
        for line_id, line in enumerate(lines)
    ]
    return sorted(
        csv_lines.parse_lines(
            make_df(spark, TRIP_CSV_LINES, rows), TAXI_TRIPS.schema
        ).collect()
    )


def test_valid_fields_are_cast_to_schema_types(spark):
    rows = parse_with_spark(
        spark,
        [make_csv_line(**{column: text}) for column, text, _ in VALID_FIELD_CASES],
    )
    assert [
        (row.status, row[column])
        for row, (column, _, _) in zip(rows, VALID_FIELD_CASES)
    ] == [("ok", value) for _, _, value in VALID_FIELD_CASES]


def test_invalid_field_marks_whole_line_as_bad_value(spark):
    lines = [
        make_csv_line(**{column: text})
        for column, texts in INVALID_FIELD_VALUES.items()
        for text in texts
    ]
    for row in parse_with_spark(spark, [*lines, ",".join(VALID_RECORD)]):
        assert row[3:] == ("bad_value", *[None] * 9), row.line


def test_wrong_field_count_or_malformed_quotes_mark_line_as_bad_shape(spark):
    lines = [make_csv_line(payment_type=text) for text in MALFORMED_LAST_FIELDS]
    for row in parse_with_spark(
        spark,
        [
            *lines,
            "",
            "," * 7,
            make_csv_line(taxi_id='"7'),
            ",".join([make_csv_line()] * 500),
        ],
    ):
        assert row[3:] == ("bad_shape", *[None] * 9), row.line


def parse_with_python(line):
    def parse_timestamp(text):
        re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(Z|[+-]\d\d:\d\d)", text
        ).group()
        return (
            datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f%z")
            .astimezone(timezone.utc)
            .replace(tzinfo=None)
        )

    def make_int_parser(bits):
        valid_range = range(-(2 ** (bits - 1)), 2 ** (bits - 1))
        return lambda text: valid_range[
            valid_range.index(int(re.fullmatch(r"-?[0-9]+", text).group()))
        ]

    def parse_double(text):
        return float(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text).group())

    try:
        fields = next(csv.reader([line], strict=True))
    except csv.Error:
        fields = []
    if len(fields) != 9:
        return ("bad_shape", *[None] * 9)
    parsers = [
        make_int_parser(64),
        parse_timestamp,
        parse_timestamp,
        make_int_parser(32),
        parse_double,
        parse_double,
        parse_double,
        parse_double,
        str,
    ]
    try:
        return (
            "ok",
            *(parser(text) if text else None for parser, text in zip(parsers, fields)),
        )
    except (AttributeError, ValueError):
        return ("bad_value", *[None] * 9)


def test_import_matches_python_csv_reader(spark, sample_dir):
    lines = (
        connect_duckdb(sample_dir)
        .sql("SELECT line_id, line FROM trip_csv_lines")
        .fetchall()
    )
    expected = [(line_id, *parse_with_python(line)) for line_id, line in lines]
    assert {row[1] for row in expected} == {"ok", "bad_shape", "bad_value"}
    assert_rows(taxis.trips_csv_import(spark, sample_dir), expected)


def test_fuzzed_lines_parse_identically_in_spark_and_python(spark):
    # Simulate corruption by inserting, replacing or removing a few characters.
    rng, lines = random.Random(2), []
    for _ in range(5000):
        line = make_csv_line(fare='"9"', payment_type=rng.choice(["Cash", '"a,""b"""']))
        for _ in range(rng.randrange(1, 4)):
            position = rng.randrange(len(line))
            line = (
                line[:position]
                + rng.choice([*'",.-+ \\0123Z', "", '""'])
                + line[position + rng.randrange(2) :]
            )
        lines.append(line)
    assert [row[3:] for row in parse_with_spark(spark, lines)] == [
        parse_with_python(line) for line in lines
    ]


def test_import_never_overwrites_its_input(spark, tmp_path):
    (tmp_path / "trips").mkdir()
    (tmp_path / "trips" / "day.csv").write_text(make_csv_line())
    with pytest.raises(FileExistsError, match="would replace the input"):
        import_trip_files(spark, str(tmp_path / "trips"), tmp_path.as_uri())
    assert (tmp_path / "trips" / "day.csv").exists()


def test_import_writes_trips_and_quarantine_idempotently(spark, tmp_path):
    (tmp_path / "day.csv").write_text(
        "\n".join(
            [",".join(VALID_RECORD), make_csv_line(), make_csv_line(), "", "7,cut off"]
        )
    )
    for _ in range(2):
        import_trip_files(spark, str(tmp_path / "day.csv"), str(tmp_path / "out"))
    trips = spark.read.parquet(str(tmp_path / "out" / "trips"))
    assert trips.schema == TAXI_TRIPS.schema
    assert_rows(trips, [parse_with_python(make_csv_line())[1:]] * 2)
    invalid_lines = {
        ",".join(VALID_RECORD): "bad_value",
        "": "bad_shape",
        "7,cut off": "bad_shape",
    }
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine")).drop(
        "line_id"
    )
    assert_rows(
        quarantine,
        [("day.csv", line, status) for line, status in invalid_lines.items()],
    )


def test_single_file_export_is_standard_csv_and_round_trips(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, "\t", "\r", "\n", "\x00", "\ufeff", '"', '\\"', "a,"]
    trips = make_df(
        spark, TAXI_TRIPS, [{"payment_type": text} for text in texts]
    ).repartition(4)
    assert_rows(
        csv_files.round_trip(trips, str(tmp_path / "out"), single_file=True), trips
    )
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert sorted(fields[8] for fields in csv.reader(csv_file)) == sorted(
            text or "" for text in texts
        )


def test_read_without_schema_returns_string_columns_with_default_names(spark, tmp_path):
    csv_files.write_csv(spark.sql("VALUES (1, 2.5)"), str(tmp_path / "out"))
    assert csv_files.read_csv(spark, str(tmp_path / "out")).first().asDict() == {
        "_c0": "1",
        "_c1": "2.5",
    }


def test_write_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        csv_files.write_csv(spark.range(1), str(tmp_path))
