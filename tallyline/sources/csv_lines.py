"""Strict parsing of external CSV lines to distinguish malformed records from valid ones.

``from_csv`` is too permissive for this: it accepts ``1e3``, ``NaN``, padded numbers and unclosed quotes, and
doesn't distinguish structural errors from invalid values.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"

# Possessive quantifiers never backtrack, so a line of any length matches in linear time and constant stack space.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_INTEGER = r"-?[0-9]++"
_DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?"
_HOUR_AND_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_LOCAL_TIME = rf"(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_HOUR_AND_MINUTE}:[0-5][0-9]\.[0-9]{{3}}"
_TIMESTAMP = rf"{_LOCAL_TIME}(?:Z|[+-]{_HOUR_AND_MINUTE})"
_LOCAL_TIME_LENGTH = len("2016-04-01T08:15:00.000")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``line_id`` (unique, not consecutive), ``file_name`` and ``line`` columns."""
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_name"),
        col("value").alias("line"),
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``lines``, adding ``status`` and the ``schema`` columns, which are null unless the status is ``ok``.

    A line is ``bad_shape`` if it has the wrong field count or unclosed quotes, and ``bad_value`` if a field
    can't be parsed as its type. Empty fields become null and whitespace is not trimmed. Timestamps must look
    like ``2016-04-01T08:15:00.000+03:00`` or end in ``Z``, and are converted to UTC.
    """
    fields = col("_fields")
    raw_values = {name: get(fields, i) for i, name in enumerate(schema.names)}
    has_bad_value = reduce(
        operator.or_,
        (col(name).isNull() & (text != "") for name, text in raw_values.items()),
    )
    return (
        lines.withColumn("_fields", _split_fields(col("line"), len(schema)))
        .withColumn("_fields", when(array_size(fields) == len(schema), fields))
        .withColumns(
            {
                name: _parse_field(text, schema[name].dataType)
                for name, text in raw_values.items()
            }
        )
        .withColumn(
            "status",
            when(fields.isNull(), BAD_SHAPE)
            .when(has_bad_value, BAD_VALUE)
            .otherwise(OK),
        )
        .withColumns(
            {name: when(col("status") == OK, col(name)) for name in schema.names}
        )
        .select(*lines.columns, "status", *schema.names)
    )


def _split_fields(line: Column, num_fields: int) -> Column:
    """Split a line into unquoted fields. Most lines have no quotes and take the fast path of splitting on commas."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return when(~line.contains('"'), split(line, ",", num_fields + 1)).when(
        _matches(line, ",".join([_FIELD] * num_fields)),
        transform(quoted_fields, _unquote),
    )


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _parse_field(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is empty or invalid."""
    match data_type:
        case StringType():
            return when(text != "", text)
        case IntegralType():
            return when(_matches(text, _INTEGER), text.try_cast(data_type))
        case DoubleType():
            number = text.try_cast(data_type)
            return when(
                _matches(text, _DECIMAL) & (F.abs(number) < float("inf")), number
            )
        case TimestampNTZType():
            return when(_matches(text, _TIMESTAMP), _parse_utc_timestamp(text))
    raise TypeError(f"CSV fields can't be checked as {data_type.simpleString()}")


def _parse_utc_timestamp(text: Column) -> Column:
    local_time = text.substr(1, _LOCAL_TIME_LENGTH).try_cast("timestamp_ntz")
    offset = replace(
        text.substr(_LOCAL_TIME_LENGTH + 1, len("+03:00")), lit("Z"), lit("+00:00")
    )
    return local_time - offset.try_cast("interval hour to minute")
