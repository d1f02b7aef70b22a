"""Reading input tables and cutting long lineages through the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import fresh_work_dir

HASH_RANGE = 1 << 30
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` once to the shared work folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs one task and not the whole history of the frame.
    """
    return Scratch.write(frame, label).frame


@dataclass(frozen=True)
class Scratch:
    """A frame written to a new folder, which can be removed once nothing reads it any more."""

    frame: DataFrame
    path: str

    @classmethod
    def write(cls, frame: DataFrame, label: str) -> Scratch:
        path = fresh_work_dir(frame.sparkSession, label)
        frame.write.parquet(path)
        return cls(frame.sparkSession.read.schema(frame.schema).parquet(path), path)

    def remove(self) -> None:
        spark = self.frame.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def bounded_sample(frame: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows chosen by a hash of ``key`` (all, if there are fewer).

    The choice depends on the key alone, so it is the same for any layout of
    the files and on every run.
    """
    share = min(1.0, max_rows / max(1, frame.count()))
    return frame.where(F.pmod(F.xxhash64(key), F.lit(HASH_RANGE)) < int(share * HASH_RANGE))


def keep_batches_small(spark: SparkSession, size: int = 4 << 20) -> None:
    """Pass texts to Python tasks in batches of about ``size`` bytes, unless the session has a setting of its own.

    Batches of a fixed number of rows take more memory the longer the texts
    are, several times over: in the JVM, in the Python worker and on the way back.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, size)


def small_parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices that keep a task's Python objects few."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """``batch`` with one more column at the end."""
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def small_side(frame: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``frame``, marked for broadcast if a count proves that it has few narrow rows.

    Larger frames stay unmarked and are joined by a shuffle.  ``frame`` should
    be stored, so that counting it is cheap.
    """
    return F.broadcast(frame) if frame.count() <= max_rows else frame
