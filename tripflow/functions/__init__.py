"""Column expressions shared by the jobs."""

from tripflow.functions.columns import (
    PICKUP,
    DROPOFF,
    ROUTE_SEPARATOR,
    SILVER_RENAMES,
    UNKNOWN_LABEL,
    col,
    day_of_week,
    default_label,
    drop_present,
    hour_bucket,
    month_start,
    normalize_timestamps,
    pickup_date,
    quoted,
    route_label,
    safe_ratio,
    standardize_names,
    trip_duration,
    wall_clock,
    whole_seconds_between,
)

__all__ = [
    "PICKUP",
    "DROPOFF",
    "ROUTE_SEPARATOR",
    "SILVER_RENAMES",
    "UNKNOWN_LABEL",
    "col",
    "day_of_week",
    "default_label",
    "drop_present",
    "hour_bucket",
    "month_start",
    "normalize_timestamps",
    "pickup_date",
    "quoted",
    "route_label",
    "safe_ratio",
    "standardize_names",
    "trip_duration",
    "wall_clock",
    "whole_seconds_between",
]
