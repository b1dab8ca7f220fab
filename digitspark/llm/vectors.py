"""Embedding vectors as whole numbers, so that sums and products are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digitspark.functions.columns import is_finite
from digitspark.llm.graph import saved


def whole_vectors(rows: DataFrame, column: str, scale: int, shift: int = 0) -> tuple[DataFrame, int]:
    """``rows`` with ``column`` as ``floor(scale * x) + shift`` for each entry x, written once, and the vectors' length.

    Rows whose vector is null, or holds a null, a NaN or an infinity, are left out. A vector shorter than the
    longest one counts as filled up with zeros. The length is 0 when no row is left.
    """
    usable = rows.where(F.col(column).isNotNull() & F.forall(column, lambda x: x.isNotNull() & is_finite(x)))
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long") + shift)
    written = saved(usable.withColumn(column, whole), "vectors")
    least, most = written.agg(F.min(F.size(column)), F.max(F.size(column))).first()
    if least != most:
        missing = F.array_repeat(F.lit(shift).cast("long"), F.lit(most) - F.size(column))
        written = written.withColumn(column, F.concat(column, missing))
    return written, most or 0


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
