"""Looking after stored layers: late weather, small files, faulty refreshes and agreement between layers.

Each job reads and writes one table store.  A job that changes several tables
changes them at once, so readers never see half of it and a stopped job can
simply run again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from tripflow.functions.columns import col, hour_bucket, normalize_timestamps
from tripflow.operators.enrich import broadcast_if_small
from tripflow.operators.rollups import GOLD_ROLLUPS
from tripflow.plans.incremental import date_in, rebuild_silver_dates, refresh_gold_dates
from tripflow.plans.layers import BRONZE_TRIPS, BRONZE_WEATHER, REFRESH, SILVER, table_report
from tripflow.sources.tables import NO_VALUE, TableStore

TARGET_FILE_BYTES = 128 << 20

TABLE_TOTALS = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("source_name", StringType(), False),
        StructField("trips", LongType()),
        StructField("source_trips", LongType()),
        StructField("revenue", DoubleType()),
        StructField("source_revenue", DoubleType()),
        StructField("agrees", BooleanType(), False),
    ]
)


def dates_awaiting(silver: DataFrame, weather: DataFrame, time_column: str = "time") -> DataFrame:
    """Pickup dates (``touched_date``) with a trip in an hour for which ``weather`` has a row.

    Only the date folders of those hours are read, and of them only the pickup time.
    """
    hours = weather.select(col(time_column).alias("__arrived")).distinct()
    days = hours.select(F.to_date("__arrived").alias("touched_date")).where("touched_date IS NOT NULL").distinct()
    candidates = silver.filter(date_in(F.col("pickup_date"), days)).select("pickup_date", hour_bucket(F.col("pickup_datetime")).alias("__hour"))
    found = candidates.distinct().join(broadcast_if_small(hours), F.col("__hour") == F.col("__arrived"), "left_semi")
    return found.select(F.col("pickup_date").alias("touched_date")).distinct()


def add_late_weather(
    store: TableStore, file_name: str, arriving: DataFrame, zones: DataFrame, codes: DataFrame, time_column: str = "time"
) -> DataFrame:
    """Add a weather file that comes after its trips; return the stored silver.

    Silver is rebuilt for the pickup dates whose trips waited for one of its
    hours and for no others, and the gold tables follow.  A file that was added
    before, by its name, changes nothing.
    """
    if file_name in store.tables()[BRONZE_WEATHER]["deliveries"]:
        return store.read(SILVER)
    arriving = normalize_timestamps(arriving)
    touched = dates_awaiting(store.read(SILVER), arriving, time_column).checkpoint()
    with store.together("late weather"):
        weather = store.append(arriving, BRONZE_WEATHER, file_name)
        if not touched.isEmpty():
            rebuild_silver_dates(store, store.read(BRONZE_TRIPS), touched, weather, zones, codes, time_column)
            refresh_gold_dates(store, touched)
    return store.read(SILVER)


def files_per_date(store: TableStore, name: str = SILVER) -> DataFrame:
    """(pickup_date, row_count, files, bytes) of a table stored by date, from file footers alone."""
    per_file = store.read_with_files(name).groupBy("pickup_date", "file").agg(F.count("*").alias("n"), F.max("file_bytes").alias("size"))
    return per_file.groupBy("pickup_date").agg(
        F.sum("n").alias("row_count"), F.count("*").alias("files"), F.sum("size").alias("bytes")
    )


def compact_silver(store: TableStore, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite dates that consist of more files than their size needs; report all dates.

    A date gets one file, or as many as ``target_bytes`` per file asks for; its
    rows are dealt to them by their content, so a busy date is written by
    several tasks.  Dates that were compacted to the same size and have not
    changed since are left alone, as are dates that need nothing.
    """
    note = f"compacted to {target_bytes}"
    folders = store.tables()[SILVER]["folders"].values()
    changed = {v for folder in folders if folder["note"] != note for v in folder["values"]}
    before = files_per_date(store).checkpoint()
    crowded = {}  # one entry per calendar day at most
    for row in before.collect():
        needed = max(1, math.ceil(row.bytes / target_bytes))
        if row.files > needed and (NO_VALUE if row.pickup_date is None else row.pickup_date.isoformat()) in changed:
            crowded[row.pickup_date] = needed
    if crowded:
        silver = store.read(SILVER)
        plan = store.spark.createDataFrame(list(crowded.items()), "__date date, __pieces int")
        rows = silver.filter(date_in(F.col("pickup_date"), plan.select(F.col("__date").alias("touched_date"))))
        rows = rows.join(F.broadcast(plan), F.col("pickup_date").eqNullSafe(F.col("__date")))
        piece = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in silver.columns]), F.col("__pieces"))
        dealt = rows.withColumn("__piece", piece).repartition("pickup_date", "__piece").select(*[F.col(f"`{c}`") for c in silver.columns])
        store.replace_partitions(dealt, SILVER, crowded, balance=False, note=note)
    after = files_per_date(store).select(F.col("pickup_date").alias("__date"), F.col("files").alias("files_after"))
    return before.join(after, F.col("pickup_date").eqNullSafe(F.col("__date"))).select(
        "pickup_date", "row_count", F.col("files").alias("files_before"), "files_after"
    )


def roll_back_refresh(store: TableStore) -> DataFrame:
    """Put all tables back to their state before the latest refresh; report each with its row count.

    Nothing is read or copied but the record of that state.  A refresh is
    undone once: running the job again changes nothing.  Without an earlier
    state it fails and changes nothing.
    """
    refresh = undone = None
    for number in reversed(store.states()):
        reason = store.state(number).get("reason", "")
        undone = undone or reason.startswith("undo of ")
        if reason == REFRESH:
            refresh = number
            break
    if refresh is None or refresh - 1 not in store.states():
        raise LookupError("No state before the latest refresh is stored")
    if not undone:
        store.restore(refresh - 1, f"undo of {refresh}")
    reported = [BRONZE_TRIPS, BRONZE_WEATHER, SILVER, *(r.name for r in GOLD_ROLLUPS)]
    return table_report(store.spark, {name: store.read(name) for name in reported if name in store.tables()})


def reconcile_layers(store: TableStore) -> DataFrame:
    """Whether each stored layer accounts for the trips and revenue of the layer it was built from.

    Repeated weather hours multiply trips in silver, which then rightly
    disagrees with bronze.  Revenues agree within rounding of their sums.
    """

    def totals(name: str, trips: str, revenue: str) -> tuple[int, float | None]:
        return tuple(store.read(name).agg(F.expr(trips), F.expr(revenue)).first())

    bronze, silver = (totals(name, "count(*)", "sum(total_amount)") for name in (BRONZE_TRIPS, SILVER))
    compared = [(SILVER, BRONZE_TRIPS, silver, bronze)]
    for rollup in GOLD_ROLLUPS:
        compared.append((rollup.name, SILVER, totals(rollup.name, "coalesce(sum(count_trips), 0)", f"sum(total_{rollup.tag}_sum)"), silver))
    rows = []
    for name, source, (trips, revenue), (source_trips, source_revenue) in compared:
        close = math.isclose(revenue or 0.0, source_revenue or 0.0, rel_tol=0.0, abs_tol=1e-9 * abs(source_revenue or 0.0))
        rows.append((name, source, trips, source_trips, revenue, source_revenue, trips == source_trips and close))
    return store.spark.createDataFrame(rows, TABLE_TOTALS)
