"""Vectors packed into blocks of rows that numpy can multiply."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(name: str) -> Column:
    """Whether an array column is not null, not empty and has finite components only."""
    return F.coalesce((F.size(name) > 0) & F.forall(name, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of each vector length that occurs, and their vectors as a matrix of doubles."""
    lengths = column.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, column.take(pa.array(rows)).flatten().to_numpy().astype(np.float64).reshape(-1, length)
