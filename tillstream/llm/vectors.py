"""Vectors of whole numbers: scaled from embeddings, and as matrices in Python workers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A vector that can be scored: no null, no infinite and no undefined component.
GOOD = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"


def whole_numbers(vectors: DataFrame, scale: int, *others: str) -> DataFrame:
    """(vec_id, vector, others) of the rows that can be scored; a component x becomes floor(``scale`` * x)."""
    scaled = f"transform(embedding, x -> cast(floor({scale} * cast(x as double)) as double)) vector"
    return vectors.filter(GOOD).selectExpr("cast(vec_id as long) vec_id", scaled, *others).distinct()


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Whole numbers in rows of equal width; shorter vectors are filled up with zeros."""
    flat, ends = column.flatten().to_numpy(zero_copy_only=False), np.asarray(column.value_lengths())
    out = np.zeros((len(ends), width or int(max(ends, default=0))))
    rows = np.repeat(np.arange(len(ends)), ends)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(ends) - ends, ends)
    inside = at < out.shape[1]
    out[rows[inside], at[inside]] = flat[inside]
    return out
