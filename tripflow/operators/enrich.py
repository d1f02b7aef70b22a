"""Silver: every trip with its pickup hour's weather, zones, label and duration.

The plan is four left outer equi-joins against small lookups:

1. weather, on ``date_trunc('hour', pickup) = time`` (a repeated weather hour
   yields one row per weather row; an off-hour stamp never matches);
2. zones in the pickup role, on ``PULocationID``;
3. zones in the dropoff role, on ``DOLocationID``;
4. weather codes, on ``coco = w_code``.

The trip table is the only large input.  Each lookup is broadcast when a
bounded count proves it small, so the trips are never shuffled and a hot
zone or hour cannot skew a task; a lookup above the bound is left to the
optimizer's join choice (adaptive execution still re-plans at run time).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import (
    DROPOFF,
    PICKUP,
    SILVER_RENAMES,
    col,
    default_label,
    hour_bucket,
    pickup_date,
    standardize_names,
    trip_duration,
)

# Lookups with at most this many rows are broadcast to every task.  Zones and
# codes have a few hundred rows; hourly weather has 8,760 a year, so a
# century of it still fits, while a lookup that grows with the trips does not.
MAX_BROADCAST_ROWS = 1_000_000

# Trip columns that silver does not keep.
TRIP_DROPS = (
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "congestion_surcharge",
    "_rescued_data",
    "_c0",
)

# Weather columns that silver does not keep (besides the join time column).
WEATHER_DROPS = ("datetime", "_rescued_data", "_c0", "coco", "pickup_hour")


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Each partition sends one partial count, so no rows are gathered in one
    task even when the answer is no.
    """
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only for a side whose row count is proven bounded."""
    return F.broadcast(df) if is_small(df, max_rows) else df


@dataclass(frozen=True)
class ZoneRole:
    """Names a zone lookup takes in one role (pickup or dropoff)."""

    trip_key: str
    borough: str
    zone: str

    @property
    def lookup_key(self) -> str:
        return f"__{self.trip_key}_zone"


PICKUP_ROLE = ZoneRole("PULocationID", "pickup_location", "pickup_zone")
DROPOFF_ROLE = ZoneRole("DOLocationID", "dropoff_location", "dropoff_zone")

WEATHER_HOUR = "__weather_hour"
WEATHER_CODE = "__weather_code"


def _lower(names) -> set[str]:
    return {n.lower() for n in names}


def zone_roles(zones: DataFrame, role: ZoneRole) -> DataFrame:
    """The zone table in one role: its id as the role's join key, borough and zone renamed.

    Only the id, borough and zone name are kept, so extra lookup columns
    never reach silver twice.
    """
    return zones.select(
        col("LocationID").alias(role.lookup_key),
        col("Borough").alias(role.borough),
        col("Zone").alias(role.zone),
    )


def project_codes(codes: DataFrame) -> DataFrame:
    """The weather-code table narrowed to ``w_code`` and ``w_desc``."""
    return codes.select(col("w_code"), col("w_desc"))


def weather_columns(trips: DataFrame, weather: DataFrame, time_column: str = "time") -> dict[str, str]:
    """Weather columns that silver keeps (all but the time keys, codes and row ids) and their names there.

    One that shares its name with a trip column is prefixed with ``weather_``.
    """
    taken = _lower(trips.columns) | _lower(SILVER_RENAMES.get(c, c) for c in trips.columns)
    dropped = _lower(WEATHER_DROPS) | {time_column.lower()}
    kept = [c for c in weather.columns if c.lower() not in dropped]
    return {c: f"weather_{c}" if c.lower() in taken else c for c in kept}


def join_hourly_weather(
    trips: DataFrame, weather: DataFrame, time_column: str = "time", max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Attach the weather rows stamped at each trip's pickup hour (left join; a repeated hour repeats the trip).

    Adds the kept weather columns and the condition code (as a helper
    column for the label join).  Weather is broadcast after a bounded size
    check, so trips are never shuffled for it.
    """
    code = col("coco") if "coco" in _lower(weather.columns) else F.lit(None).cast("double")
    side = weather.select(
        col(time_column).alias(WEATHER_HOUR),
        *[col(c).alias(name) for c, name in weather_columns(trips, weather, time_column).items()],
        code.alias(WEATHER_CODE),
    )
    side = broadcast_if_small(side, max_broadcast_rows)
    joined = trips.join(side, hour_bucket(col(PICKUP)) == F.col(WEATHER_HOUR), "left")
    return joined.drop(WEATHER_HOUR)


def join_zone(
    df: DataFrame, zones: DataFrame, role: ZoneRole, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Attach the borough and zone name of ``role``'s location id (left join; unmatched ids give NULL)."""
    side = broadcast_if_small(zone_roles(zones, role), max_broadcast_rows)
    return df.join(side, col(role.trip_key) == F.col(role.lookup_key), "left").drop(role.lookup_key)


def join_pickup_zone(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach ``pickup_location`` (borough) and ``pickup_zone`` on ``PULocationID``."""
    return join_zone(df, zones, PICKUP_ROLE)


def join_dropoff_zone(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach ``dropoff_location`` (borough) and ``dropoff_zone`` on ``DOLocationID``."""
    return join_zone(df, zones, DROPOFF_ROLE)


def join_weather_code(df: DataFrame, codes: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Attach ``w_desc`` for the hour's condition code, ``Unknown`` when missing or unlisted."""
    side = broadcast_if_small(
        project_codes(codes).select(F.col("w_code").alias("__code_id"), F.col("w_desc").alias("__code_label")),
        max_broadcast_rows,
    )
    joined = df.join(side, F.col(WEATHER_CODE) == F.col("__code_id"), "left")
    return joined.withColumn("w_desc", default_label(F.col("__code_label"))).drop("__code_id", "__code_label")


def finish_silver(df: DataFrame) -> DataFrame:
    """Add the duration and pickup date, drop helper and unused columns, standardize names."""
    out = df.withColumns(
        {
            "trip_duration": trip_duration(col(PICKUP), col(DROPOFF)),
            "pickup_date": pickup_date(col(PICKUP)),
        }
    )
    dropped = _lower(TRIP_DROPS) | {WEATHER_CODE.lower()}
    out = out.select(*[col(c) for c in out.columns if c.lower() not in dropped])
    return standardize_names(out)


def enrich_trips(
    trips: DataFrame,
    weather: DataFrame,
    zones: DataFrame,
    codes: DataFrame,
    weather_time_column: str = "time",
) -> DataFrame:
    """Build silver rows from bronze trips, weather and the two lookups.

    Output columns: the surviving trip columns (renamed to the silver
    spelling), the surviving weather columns, ``pickup_location``,
    ``pickup_zone``, ``dropoff_location``, ``dropoff_zone``, ``w_desc``
    (never NULL), ``trip_duration`` and ``pickup_date``.  Unknown trip and
    weather columns pass through.  One row per trip when the lookup keys are
    unique; duplicate lookup keys multiply trips, as plain joins do.
    """
    return (
        trips.transform(join_hourly_weather, weather, weather_time_column)
        .transform(join_pickup_zone, zones)
        .transform(join_dropoff_zone, zones)
        .transform(join_weather_code, codes)
        .transform(finish_silver)
    )
