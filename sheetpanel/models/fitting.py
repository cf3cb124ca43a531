"""Per-region model fitting with an Arrow UDF."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

# Separating trend from seasonality requires at least two full seasonal cycles.
MIN_TRAIN_WEEKS = 104


def fit_per_region(
    regions: DataFrame,
    fit_fn: Callable[..., list[tuple]],
    input_cols: list[str],
    output_schema: str,
) -> DataFrame:
    """Apply `fit_fn` to each row, replacing `input_cols` with the exploded results, which follow `output_schema`.

    Each input column is an array of structs, passed to `fit_fn` as one NumPy array per field. Arrays hold
    one element per week, so their length is bounded by the date range regardless of publisher or feed size.
    """
    result_type = ArrayType(StructType.fromDDL(output_schema))

    @arrow_udf(result_type)
    def fit_batch(*columns: pa.Array) -> pa.Array:
        row_args = (
            [field.to_numpy() for array in row for field in array.values.flatten()]
            for row in zip(*columns)
        )
        return pa.array(
            [fit_fn(*arrays) for arrays in row_args], to_arrow_type(result_type)
        )

    return regions.select("*", inline(fit_batch(*input_cols))).drop(*input_cols)
