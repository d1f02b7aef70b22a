"""Embedding tables as blocks of integer vectors, for jobs that pass over them many times."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 18
_LARGEST = float(1 << 28)  # squared distances of shorter entries fit a long


def usable_vectors(vectors: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """Rows of ``vectors`` whose embedding can be scaled to integers, and its length.

    Null and empty embeddings are left out, and so are those with a null or
    non-finite entry, an entry of 2^28 or more once it is multiplied by
    ``scale``, or another length than most.  The length is 0 if
    nothing is left.
    """
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < _LARGEST / scale, F.lit(False)))
    sound = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & whole)
    lengths = sound.groupBy(F.size("embedding").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = common.length if common else 0
    return sound.where(F.size("embedding") == length), length


def scaled(embeddings: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * entry) of every entry, as rows of longs; all embeddings have one length."""
    entries = np.asarray(embeddings.flatten(), np.float64)
    return np.floor(scale * entries).astype(np.int64).reshape(len(embeddings), -1)


def block_slices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose vectors fill one block."""
    rows = max(1, BLOCK_BYTES // (8 * max(1, length)))
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
