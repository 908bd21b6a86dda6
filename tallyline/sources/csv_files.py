"""Lossless reading and writing of headerless CSV.

Spark's defaults trim whitespace, escape with backslashes, truncate timestamps to milliseconds and read empty
strings as null. These functions use standard quoting instead: null is an empty field and an empty string is ``""``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "false",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(
    df: DataFrame, folder: str, single_file: bool = False, replace: bool = False
) -> None:
    """Write ``df`` as CSV to ``folder``, which must not exist unless ``replace`` is set.

    ``single_file`` sends every row through one task, so use it only for small exports.
    """
    output_df = df.repartition(1) if single_file else df
    output_df.write.options(**CSV_OPTIONS).csv(
        folder, mode="overwrite" if replace else "errorifexists"
    )


def read_csv(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``write_csv`` output, failing on malformed rows. Without a schema, columns are unnamed strings."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    # Only string columns can contain newlines, and multiLine prevents Spark from splitting a file across tasks.
    has_strings = schema is None or any(
        isinstance(field.dataType, StringType) for field in schema
    )
    # Unquoted empty fields are always null. A sentinel that matches no field preserves quoted empty strings.
    null_sentinel = uuid.uuid4().hex
    return reader.options(**CSV_OPTIONS).csv(
        folder, mode="FAILFAST", multiLine=has_strings, nullValue=null_sentinel
    )


def round_trip(
    df: DataFrame, folder: str, single_file: bool = False, replace: bool = False
) -> DataFrame:
    """Export ``df`` as CSV and read it back with its original schema."""
    write_csv(df, folder, single_file, replace)
    return read_csv(df.sparkSession, folder, df.schema)
