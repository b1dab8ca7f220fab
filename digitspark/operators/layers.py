"""Network layers as DataFrame operators over ARRAY<DOUBLE> columns.

``dense`` multiplies a feature-vector column by one layer's weights (taken
from a parameter table and shipped to tasks; bounded by the layer size) in
NumPy on Arrow batches; ``relu`` and ``softmax`` are JVM-side array
expressions. Chained — dense, relu, dense, relu, dense, softmax — they give
the same probabilities as scoring the whole network at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digitspark import runtime
from digitspark.functions.columns import relu_strict, softmax as softmax_expr
from digitspark.operators.arrow_batches import list_array
from digitspark.operators.model import MAX_MODEL_PARAMS


def _vectors(arr: pa.Array, width: int) -> np.ndarray:
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if arr.null_count:
        raise ValueError("null feature vector")
    lengths = arr.value_lengths().to_numpy(zero_copy_only=False)
    if len(lengths) and not np.all(lengths == width):
        raise ValueError(f"ragged feature vectors: every vector must hold {width} values")
    values = arr.flatten()
    if values.null_count:
        raise ValueError("null feature value")
    mat = values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(arr), width)
    if not np.all(np.isfinite(mat)):
        raise ValueError("non-finite feature value")
    return mat


def dense(df: DataFrame, col: str, params: DataFrame, layer: int, out: str = "z") -> DataFrame:
    """Add ``out``: b[o] + sum_i W[o, i] x[i] for the vector column ``col``.

    ``params`` holds (layer, out_idx, in_idx, value) rows; in_idx -1 is the bias.
    Null, ragged or non-finite vectors fail the job.
    """
    rows = params.where(F.col("layer") == layer)
    n = rows.count()
    if n > MAX_MODEL_PARAMS:
        raise ValueError(f"layer {layer} has {n} parameters, more than may be shipped to tasks")
    pdf = rows.select("out_idx", "in_idx", "value").toPandas()
    n_out, n_in = int(pdf.out_idx.max()) + 1, int(pdf.in_idx.max()) + 1
    w = np.zeros((n_out, n_in))
    b = np.zeros(n_out)
    wr = pdf[pdf.in_idx >= 0]
    br = pdf[pdf.in_idx < 0]
    w[wr.out_idx.to_numpy(), wr.in_idx.to_numpy()] = wr.value.to_numpy()
    b[br.out_idx.to_numpy()] = br.value.to_numpy()
    runtime.ship_package(df.sparkSession)
    schema = df.select("*", F.array(F.lit(0.0)).alias(out)).schema

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = _vectors(batch.column(batch.schema.get_field_index(col)), n_in)
            z = x @ w.T + b
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, list_array(z)], names=[*batch.schema.names, out]
            )

    return df.mapInArrow(run, schema)


def relu(df: DataFrame, col: str, out: str = "a") -> DataFrame:
    """Add ``out`` = max(col, 0) elementwise; a null or NaN element fails the job."""
    return df.withColumn(out, relu_strict(F.col(col)))


def softmax(df: DataFrame, col: str, out: str = "probability") -> DataFrame:
    """Add ``out`` = exp(z - max z) / sum exp(z - max z) for the array column ``col``."""
    return df.withColumn(out, softmax_expr(F.col(col)))
