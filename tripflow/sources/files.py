"""Raw folders of Parquet and CSV files whose layouts may differ from file to file.

Files are listed first and grouped by layout: column names and types for
Parquet, the header line for CSV.  Each group has a reader of its own and the
groups are united by column name, so a reordered, missing or newly added
column never shifts values into a neighbour.  Only files directly in the
folder count; stray files and subfolders are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Formats a raw folder can be read as, and the file formats each stands for.
FORMATS = {"parquet": ("parquet",), "csv": ("csv",), "mixed": ("parquet", "csv")}

# Files whose layout is read at the same time.
LAYOUT_READERS = 32

# CSV stamps carry microseconds; Spark's default text form keeps only millis.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


class NoInputError(ValueError):
    """A folder holds no file of the requested format (or does not exist)."""


def files_in(spark: SparkSession, folder: str, kind: str) -> list[str]:
    """Sorted paths of the ``kind`` files directly in ``folder``; none if it is missing."""
    try:
        listing = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*.{kind}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return sorted(row.path for row in listing.select("path").collect())  # names only, no content


def _layouts(paths: list[str], layout: Callable[[str], Hashable]) -> dict[Hashable, list[str]]:
    """``paths`` grouped by ``layout``, which reads the start or end of one file; many are read at a time."""
    groups = defaultdict(list)
    with ThreadPoolExecutor(LAYOUT_READERS) as readers:
        for path, found in zip(paths, readers.map(layout, paths), strict=True):
            groups[found].append(path)
    return groups


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of ``frames``, aligned by column name without regard to case.

    Spelling and order follow the first frame, later columns go last, a
    missing column is NULL, and numbers take the wider type.
    """
    united, *others = frames
    for frame in others:
        united = united.unionByName(frame, allowMissingColumns=True)
    return united


def _read_parquet(spark: SparkSession, paths: list[str], schema: StructType | None) -> DataFrame:
    if schema is not None:
        return spark.read.schema(schema).parquet(*paths)
    layouts = _layouts(paths, lambda path: spark.read.parquet(path).schema.json())
    return union_by_name(spark.read.parquet(*group) for group in layouts.values())


def _read_csv(spark: SparkSession, paths: list[str], schema: StructType | None) -> DataFrame:
    layouts = _layouts(paths, lambda path: tuple(spark.read.csv(path, header=True).columns))
    frames = []
    for header, group in layouts.items():
        reader = spark.read.option("header", True).option("mode", "FAILFAST")
        if schema is None:
            frames.append(reader.option("inferSchema", True).csv(group))
            continue
        declared = {field.name.lower(): field for field in schema}
        placed = StructType([declared.get(name.lower(), StructField(name, StringType())) for name in header])
        known = [f"`{field.name}`" for field in placed if field.name.lower() in declared]
        frames.append(reader.schema(placed).csv(group).select(*known))
    if schema is None:
        return union_by_name(frames)
    return union_by_name([spark.createDataFrame([], schema), *frames])


def scan_parquet(spark: SparkSession, folder: str, *, schema: StructType | None = None) -> DataFrame:
    """The Parquet files of ``folder``, with integers of the widest type found."""
    return _scan(spark, folder, "parquet", parquet_schema=schema)


def scan_csv(spark: SparkSession, folder: str, *, schema: StructType | None = None) -> DataFrame:
    """The CSV files of ``folder``, each with a header line.

    A declared ``schema`` fixes names, order and types and saves the extra
    pass over the data that type inference costs.  A value that does not fit
    its type, or a cut-off row, fails the job.  A blank first header name reads
    as ``_c0``.
    """
    return _scan(spark, folder, "csv", csv_schema=schema)


def scan_mixed(
    spark: SparkSession, folder: str, *, parquet_schema: StructType | None = None, csv_schema: StructType | None = None
) -> DataFrame:
    """All Parquet and CSV files of ``folder``, with Parquet names and order first."""
    return _scan(spark, folder, "mixed", parquet_schema=parquet_schema, csv_schema=csv_schema)


def check_format(data_format: str) -> str:
    """The known spelling of a format name; any other name is an error."""
    chosen = (data_format or "").strip().lower()
    if chosen not in FORMATS:
        raise ValueError(f"Unknown data format {data_format!r}; expected one of {', '.join(FORMATS)}")
    return chosen


def scan_by_format(
    spark: SparkSession, folder: str, data_format: str = "parquet", *, csv_schema: StructType | None = None
) -> DataFrame:
    """Read ``folder`` as ``parquet``, ``csv`` or ``mixed`` (case ignored).

    Any other format is rejected rather than silently read as Parquet.
    """
    return _scan(spark, folder, check_format(data_format), csv_schema=csv_schema)


def _scan(
    spark: SparkSession, folder: str, data_format: str, parquet_schema: StructType | None = None, csv_schema: StructType | None = None
) -> DataFrame:
    readers = {"parquet": (_read_parquet, parquet_schema), "csv": (_read_csv, csv_schema)}
    frames = []
    for kind in FORMATS[data_format]:
        if paths := files_in(spark, folder, kind):
            read, schema = readers[kind]
            frames.append(read(spark, paths, schema))
    if not frames:
        raise NoInputError(f"No {' or '.join(FORMATS[data_format])} files found at {folder}")
    return union_by_name(frames)
