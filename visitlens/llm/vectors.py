"""Embedding vectors as whole numbers, on which sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * c)`` of each entry; NULL if the vector or an entry is NULL, or an entry isn't finite."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    entries = vector.cast("array<double>")
    return F.when(F.forall(entries, finite), F.transform(entries, lambda c: F.floor(c * scale)))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; what a shorter one lacks counts as 0."""
    flat, sizes = vectors.flatten().to_numpy(zero_copy_only=False), np.diff(vectors.offsets.to_numpy())
    if (sizes == width).all():
        return flat.reshape(len(vectors), width)
    full = np.zeros((len(vectors), width), np.int64)
    full[np.arange(width) < sizes[:, None]] = flat
    return full


def exact(values: np.ndarray, bound: int) -> np.ndarray:
    """``values`` in a type that holds whole numbers up to ``bound``: 64 bits where they do, else Python's own."""
    return values if bound < 1 << 63 else values.astype(object)
