"""Embedding columns as integer vectors, and their numpy form inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """Whether ``vector`` is there and has neither null nor non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def scaled(vector: Column, scale: int) -> Column:
    """Each component as the integer ``floor(scale * x)``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def as_matrix(vectors: pd.Series, dims: int, dtype: type) -> np.ndarray:
    """One row per vector; a vector shorter than ``dims`` ends in zeros."""
    out = np.zeros((len(vectors), dims), dtype)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def exact_dtype(peak: int, dims: int) -> type:
    """Number type in which sums of ``dims`` products of components up to ``peak`` are exact.

    Doubles are much faster and exact below 2**53.  Fails where 64 bits are too few."""
    largest = peak * peak * dims
    if largest >= 2**63:
        raise ValueError("vector components are too large for 64-bit results")
    return np.float64 if largest < 2**53 else np.int64
