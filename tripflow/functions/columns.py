"""Column expressions and schema helpers shared by every job.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing evaluates in Python per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Raw trip columns renamed to the silver spelling (raw name -> silver name).
SILVER_RENAMES: dict[str, str] = {
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "PUBorough": "pickup_location",
    "PUZone": "pickup_zone",
    "DOBorough": "dropoff_location",
    "DOZone": "dropoff_zone",
    "VendorID": "vendor_id",
    "RateCodeID": "rate_code",
    "Airport_fee": "airport_fee",
}

# Label of a trip whose pickup hour has no weather row or an unlisted code.
UNKNOWN_LABEL = "Unknown"

# Separator between the pickup and dropoff borough of a route.
ROUTE_SEPARATOR = " > "


def quoted(name: str) -> str:
    """Backtick-quote a column name so dots or spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str, alias: str | None = None) -> Column:
    """A column by its literal name, optionally qualified by a DataFrame alias."""
    return F.col(f"{alias}.{quoted(name)}" if alias else quoted(name))


def normalize_timestamps(df: DataFrame) -> DataFrame:
    """Cast every top-level TIMESTAMP_NTZ column to TIMESTAMP in the session zone.

    Names and column order are kept; nested fields are left alone.  The cast
    keeps the wall-clock value, so a zoneless 08:15 reads as 08:15 in the
    session zone.
    """
    casts = {
        f.name: col(f.name).cast(TimestampType())
        for f in df.schema.fields
        if isinstance(f.dataType, TimestampNTZType)
    }
    return df.withColumns(casts) if casts else df


def drop_present(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop whichever of ``names`` exist (matched like Spark resolves names)."""
    return df.drop(*names)


def standardize_names(df: DataFrame, renames: Mapping[str, str] = SILVER_RENAMES) -> DataFrame:
    """Apply ``renames`` to the columns that exist, matching names case-insensitively."""
    lower = {k.lower(): v for k, v in renames.items()}
    present = {c: lower[c.lower()] for c in df.columns if c.lower() in lower}
    return df.withColumnsRenamed(present) if present else df


def hour_bucket(ts: Column) -> Column:
    """Floor a timestamp to the start of its hour."""
    return F.date_trunc("hour", ts)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole epoch seconds, each stamp truncated first.

    From 00:00:00.9 to 00:00:01.1 this counts one second, which is how the
    silver duration is defined; ``timestampdiff`` would count none.
    """
    return F.unix_timestamp(end) - F.unix_timestamp(start)


def trip_duration(pickup: Column, dropoff: Column) -> Column:
    """Trip length in minutes, rounded half away from zero to 2 decimals.

    Negative and zero durations are kept; a NULL stamp gives NULL.
    """
    return F.round(whole_seconds_between(pickup, dropoff) / F.lit(60), 2)


def pickup_date(ts: Column) -> Column:
    """Calendar date of a timestamp in the session zone."""
    return F.to_date(ts)


def day_of_week(ts: Column) -> Column:
    """Weekday of a timestamp, 1 = Sunday through 7 = Saturday."""
    return F.dayofweek(ts)


def route_label(pickup_borough: Column, dropoff_borough: Column) -> Column:
    """``pickup > dropoff``; a NULL part is skipped, two NULLs give ''."""
    return F.concat_ws(ROUTE_SEPARATOR, pickup_borough, dropoff_borough)


def default_label(label: Column) -> Column:
    """Replace a missing weather label with ``Unknown``."""
    return F.coalesce(label, F.lit(UNKNOWN_LABEL))


def month_start(date: Column) -> Column:
    """First day of the month of a date (DATE)."""
    return F.trunc(date, "month")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, denominator)


def wall_clock(value: dt.datetime) -> Column:
    """A zoneless timestamp literal: the same wall-clock time in any session zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
