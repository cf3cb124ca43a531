"""Helpers for processing text in Spark tasks as UTF-8 bytes, words and n-gram hashes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

# Uses the same whitespace delimiters as `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

BATCH_BYTES = "8m"
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit to `BATCH_BYTES`, unless a limit is already configured.

    A task copies each batch several times, and all copies are held outside the executor's heap.
    """
    spark.conf.set(
        _BATCH_BYTES_CONFIG_KEY,
        spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) or BATCH_BYTES,
    )


def utf8(text: Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def each(values: pa.Array) -> Iterator:
    """Lazily convert Arrow values to Python objects to avoid holding a second copy of the batch in memory."""
    return (value.as_py() for value in values)


def apply_text_udf(
    func: Callable[..., object], result_type: str, *text_cols: Column
) -> Column:
    """Apply `func` row by row to the UTF-8 bytes of `text_cols` using an Arrow UDF."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(map(func, *map(each, arrays)), arrow_type, size=len(arrays[0]))

    return arrow_udf(process_batch, spark_type)(*map(utf8, text_cols))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash per sliding window of `width` unsigned integers, or an empty array for shorter input."""
    n_windows = max(len(items) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes += items[offset : offset + n_windows]
        hashes *= HASH_MULTIPLIER
    return hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than `np.unique` on short arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the distinct `width`-word shingles of the ASCII-lowercased text as sorted signed 64-bit hashes.

    A text shorter than `width` words produces one shingle of all its words. A text with no words produces none.
    """
    words = word_hashes(text.lower().split())
    return sorted_distinct(
        window_hashes(words, min(width, max(len(words), 1))).view(np.int64)
    )
