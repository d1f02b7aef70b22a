"""Session helpers: the time zone the jobs assume and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_ZONE = "UTC"


def pin_session_zone(spark: SparkSession, zone: str = SESSION_ZONE) -> None:
    """Make zoneless trip stamps read as wall-clock time in ``zone``.

    Hour buckets, dates and durations all depend on the session zone, so the
    jobs pin it before building a plan.
    """
    spark.conf.set("spark.sql.session.timeZone", zone)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none (a local run), one is derived from the
    session's warehouse folder and registered, so that ``DataFrame.checkpoint``
    and the table store agree on a single shared place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_tripflow_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tripflow/{label}-{uuid.uuid4().hex[:12]}"
