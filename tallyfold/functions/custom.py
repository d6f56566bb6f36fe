"""Wrap Python functions as scalar UDFs for the DataFrame API and Spark SQL.

Values are passed to Python as Arrow arrays, which preserve types exactly and can be converted to
pandas or NumPy as needed. For aggregates, see `tallyfold.operators.mergeable`.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyfold.functions.registry import require_non_builtin_name


def make_column_function(
    func: Callable, return_type: str, *, vectorized: bool = True
) -> Callable[..., Column]:
    """Wrap `func` as a UDF that takes columns and literals and returns the SQL type `return_type`.

    `func` takes one Arrow array per argument and returns an array or list of the same length.
    With `vectorized=False`, it takes and returns scalars. Rows with a null argument return null
    and are never passed to `func`. Non-`Column` arguments, including strings, are literals.
    """
    udf = _make_scalar_udf(func, return_type, vectorized)
    return lambda *args: udf(*map(F.lit, args))


def register_scalar(
    spark: SparkSession,
    name: str,
    func: Callable,
    return_type: str,
    *,
    vectorized: bool = True
) -> None:
    """Register `func` as the SQL function `name`. See `make_column_function` for its contract."""
    require_non_builtin_name(spark, name)
    spark.udf.register(name, _make_scalar_udf(func, return_type, vectorized))


def _make_scalar_udf(func: Callable, return_type: str, vectorized: bool) -> Callable:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_func(columns: list[pa.Array]) -> pa.Array:
        if vectorized:
            return pa.array(func(*columns), arrow_type)
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), arrow_type
        )

    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        non_null_mask = reduce(pc.and_, map(pc.is_valid, columns)).to_numpy(
            zero_copy_only=False
        )
        result_indices = pa.array(np.cumsum(non_null_mask) - 1, mask=~non_null_mask)
        return apply_func([column.filter(non_null_mask) for column in columns]).take(
            result_indices
        )

    return F.arrow_udf(evaluate_batch, return_type)
