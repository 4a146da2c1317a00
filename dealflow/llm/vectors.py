"""Helpers for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most vectors that a tree is fitted on; every vector is then placed in it.
SAMPLE = 50_000


def is_usable(vector: str) -> Column:
    """Whether a vector has only finite components and isn't all zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def sample_matrix(rows: DataFrame, vector: str, seed: int) -> np.ndarray:
    """Up to ``SAMPLE`` vectors in a fixed random order, on the driver."""
    chosen = rows.select(vector).orderBy(F.xxhash64(vector, F.lit(seed)), vector).limit(SAMPLE).toArrow()
    lists = chosen.column(0).combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    return as_matrix(lists, max([0, *lists.value_lengths().to_pylist()]))
