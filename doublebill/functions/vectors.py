"""Column expressions for vector operations."""

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    from_json,
    lit,
    struct,
    to_json,
    zip_with,
)
from pyspark.sql.types import StructType


def sparse_vector(size: Column, indices: Column, value: Column) -> Column:
    """Build an MLlib sparse vector with ``value`` at each of ``indices``, which must be in ascending order.

    Spark has no built-in function for this, but it can parse a vector from JSON, which avoids a Python UDF.
    """
    fields = struct(
        lit(0).alias("type"),
        size.alias("size"),
        indices.alias("indices"),
        array_repeat(value, F.size(indices)).alias("values"),
    )
    return from_json(
        to_json(struct(fields.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]


def multiply_by_matrix(vector: Column, matrix: np.ndarray) -> Column:
    """Multiply a row vector, given as an array of doubles, by a small matrix."""
    input_dim, output_dim = matrix.shape

    def multiply(vectors: pa.Array) -> pa.Array:
        products = (
            vectors.flatten().to_numpy().reshape(len(vectors), input_dim) @ matrix
        )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * output_dim, products.ravel()
        )

    return arrow_udf(multiply, "array<double>")(vector)


def dot(a: Column, b: Column) -> Column:
    """Compute the dot product of two arrays of doubles."""
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )
