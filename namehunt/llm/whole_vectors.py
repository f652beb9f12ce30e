"""Vectors as whole numbers, so that distances and means come out the same on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Each component is multiplied by this and rounded down.
SCALE = 1024
#: Scaled components beyond this could have squared distances that do not fit 64 bits.
LARGEST = 1 << 26


def whole_vectors(vectors: DataFrame, embedding: str = "embedding") -> DataFrame:
    """``vectors`` with its vector as ``whole``, an array of scaled integers.

    Vectors that are null, or that hold null or non-finite components, are left out.
    Components beyond 65,536 either way raise an error.
    """
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def scaled(x: Column) -> Column:
        value = F.floor(x.cast("double") * SCALE)
        too_large = F.raise_error(F.lit("a vector has a component beyond 65,536, too large for exact distances"))
        return F.when(F.abs(value) > LARGEST, too_large.cast("int")).otherwise(value.cast("int"))

    # Later conditions may be moved before this one, so what is not finite stays away from the conversion.
    whole = F.when(F.coalesce(finite, F.lit(False)), F.transform(embedding, scaled))
    return vectors.withColumn("whole", whole).where(F.col("whole").isNotNull())


def matrix(column: pa.Array | pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """The arrays of a column, all of one length, as the rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) \
        else column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(len(column), -1)


def total_by_place(partials: DataFrame, shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Add up the numbers that tasks give for each ``place`` of an array, whose size does not depend on the data."""
    total = np.zeros(int(np.prod(shape)), dtype)
    for place, value in partials.groupBy("place").agg(F.sum("value")).collect():
        total[place] = value
    return total.reshape(shape)


def partial_totals(values: np.ndarray) -> pa.RecordBatch:
    """What one task adds to the array that :func:`total_by_place` gives."""
    flat = values.ravel()
    places = np.flatnonzero(flat)
    return pa.RecordBatch.from_arrays([pa.array(places.astype(np.int32)), pa.array(flat[places])], ["place", "value"])
