"""Date and time expressions that are independent of the session time zone.

Timestamps are ``timestamp_ntz`` values in UTC. A zone is either a fixed offset, which is added
directly, or a name such as ``"America/Chicago"``, which accounts for daylight saving time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    convert_timezone,
    hour,
    lit,
    timestamp_add,
    unix_micros,
)

Zone = timedelta | str

LOCAL_ZONE: Zone = timedelta(hours=3)


def local_time(column: str, zone: Zone = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    if isinstance(zone, timedelta):
        return col(column) + lit(zone)
    return convert_timezone(lit("UTC"), lit(zone), column)


def local_date(column: str, zone: Zone = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to the local date in ``zone``."""
    return local_time(column, zone).cast("date")


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + hour(timestamp) * lit(timedelta(hours=1))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
