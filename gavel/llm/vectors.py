"""Embedding vectors as whole numbers, so that sums, scores and ties do not depend on the order of work."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024  # a component x becomes floor(SCALE * x)


def usable(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)), F.lit(False))


def usable_vectors(vectors: DataFrame, *columns: str) -> DataFrame:
    """``vec_id``, ``embedding`` and ``columns`` of the rows with a usable vector."""
    return vectors.select("vec_id", "embedding", *columns).where(usable(F.col("embedding")))


def whole_numbers(column: pa.Array) -> np.ndarray:
    """One row of whole numbers for each vector, as floats; shorter vectors end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), int(sizes.max(initial=0))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return rows


def exact(*matrices: np.ndarray) -> tuple[np.ndarray, ...]:
    """The matrices in a type in which their products and squared distances are exact: floats, or integers for large components."""
    largest = max(float(np.abs(m).max(initial=0)) for m in matrices)
    bound = 4 * largest * largest * max(m.shape[-1] for m in matrices)
    if bound >= 2**63:
        raise ValueError(f"components up to {largest / SCALE:g} give squared distances that no 64-bit integer holds")
    return tuple(m.astype(np.float64 if bound < 2**53 else np.int64) for m in matrices)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The exact squared distance of each point to each centre."""
    points, centres = exact(points, centres)
    return (points * points).sum(axis=1)[:, None] - 2 * (points @ centres.T) + (centres * centres).sum(axis=1)
