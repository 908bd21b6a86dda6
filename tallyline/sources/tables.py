"""Input table definitions, with schemas that are enforced on read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyline.functions.clock import to_utc_timestamp_ntz
from tallyline.sources import files


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


@dataclass(frozen=True)
class Table:
    """An input table definition: its default file name and the schema that jobs can rely on."""

    name: str
    schema: StructType

    def path_in(self, data_dir: str) -> str:
        """Return this table's path under ``data_dir``."""
        return files.join(data_dir, f"{self.name}.parquet")

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from ``data_dir``."""
        return self.read(spark, self.path_in(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a Parquet file or directory and conform it to this table's schema."""
        return self.conform(spark.read.parquet(path))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, rename and cast the columns of ``df`` to match the declared schema.

        Names are matched case-insensitively and extra columns are dropped. Integral types can be cast to any
        numeric type, any numeric type to double, zoned timestamps to UTC ``timestamp_ntz``, and vectors to
        arrays. Any other mismatch raises a ``SchemaError`` listing all errors.
        """
        if df.schema == self.schema:
            return df
        fields_by_name = {field.name.lower(): field for field in df.schema}
        columns, errors = [], []
        for declared in self.schema:
            actual = fields_by_name.get(declared.name)
            if actual is None:
                errors.append(f"column {declared.name} is missing")
            elif (column := _cast_to_declared_type(actual, declared.dataType)) is None:
                errors.append(
                    f"column {declared.name} is {actual.dataType.simpleString()}, "
                    f"not {declared.dataType.simpleString()}"
                )
            else:
                columns.append(column.alias(declared.name))
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return df.select(columns)

    def only(self, *columns: str) -> Table:
        """Return a copy of this table definition restricted to the given columns."""
        return Table(self.name, StructType([self.schema[name] for name in columns]))


def _cast_to_declared_type(
    field: StructField, declared_type: DataType
) -> Column | None:
    column = col(field.name)
    actual_type = field.dataType
    is_integral = isinstance(actual_type, IntegralType) or (
        isinstance(actual_type, DecimalType) and not actual_type.scale
    )
    match actual_type, declared_type:
        case _ if actual_type == declared_type:
            return column
        case NumericType(), NumericType() if is_integral or declared_type == _DOUBLE:
            return column.cast(declared_type)
        case TimestampType(), TimestampNTZType():
            return to_utc_timestamp_ntz(column)
        case VectorUDT(), ArrayType():
            return when(column.isNotNull(), vector_to_array(column))
        case ArrayType(elementType=NumericType()), ArrayType():
            return column.cast(declared_type)
    return None


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


_ID = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_AUDIENCE = DecimalType(10, 0)

AD_EVENTS = Table(
    "ad_events",
    _build_schema(
        date=DateType(),
        time=_TIME,
        event=_TEXT,
        platform=_TEXT,
        ad_id=_ID,
        client_union_id=_ID,
        campaign_union_id=_ID,
        ad_cost_type=_TEXT,
        ad_cost=_DOUBLE,
        has_video=_INT,
        target_audience_count=_AUDIENCE,
    ),
)

AD_DELIVERIES = Table(
    "ad_deliveries",
    StructType(
        [
            *_build_schema(delivery_id=_ID, event_id=_ID, arrival_time=_TIME),
            *AD_EVENTS.schema,
        ]
    ),
)

_LABELLED_ADS_SCHEMA = _build_schema(
    ad_id=_ID,
    target_audience_count=_AUDIENCE,
    has_video=_INT,
    is_cpm=_INT,
    is_cpc=_INT,
    ad_cost=_DOUBLE,
    day_count=_INT,
    ctr=_DOUBLE,
)
CTR_TRAIN = Table("ctr_train", _LABELLED_ADS_SCHEMA)
CTR_TEST = Table("ctr_test", _LABELLED_ADS_SCHEMA)
ADS_TO_SCORE = CTR_TEST.only(
    *(name for name in _LABELLED_ADS_SCHEMA.names if name != "ctr")
)

TAXI_TRIPS = Table(
    "taxi_trips",
    _build_schema(
        taxi_id=_ID,
        trip_start_timestamp=_TIME,
        trip_end_timestamp=_TIME,
        trip_seconds=_INT,
        trip_miles=_DOUBLE,
        fare=_DOUBLE,
        tips=_DOUBLE,
        trip_total=_DOUBLE,
        payment_type=_TEXT,
    ),
)
TAXI_CARS = Table("taxi_cars", _build_schema(taxi_id=_ID, car_model=_TEXT))
TRIP_CSV_LINES = Table(
    "trip_csv_lines", _build_schema(line_id=_ID, file_name=_TEXT, line=_TEXT)
)

REGRESSION_SAMPLES = Table(
    "regression_samples",
    _build_schema(sample_id=_ID, label=_DOUBLE, features=ArrayType(_DOUBLE)),
)

WINE_MEASUREMENTS = (
    "alcohol",
    "acidity",
    "sugar",
    "tannin",
    "colour_depth",
    "dry_extract",
    "sulphites",
    "potassium",
)
WINE_SAMPLES = Table(
    "wine_samples",
    _build_schema(
        sample_id=_ID,
        **dict.fromkeys(WINE_MEASUREMENTS, _DOUBLE),
        customer_segment=_INT,
    ),
)

FLOWER_MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
FLOWER_SAMPLES = Table(
    "flower_samples",
    _build_schema(
        sample_id=_ID, **dict.fromkeys(FLOWER_MEASUREMENTS, _DOUBLE), species=_TEXT
    ),
)
FLOWERS_TO_CLASSIFY = FLOWER_SAMPLES.only("sample_id", *FLOWER_MEASUREMENTS)
