"""Test the Arrow batch size limit for text UDFs."""

import pytest
from pyspark.sql.functions import col, repeat

from sheetpanel.llm.texts import apply_text_udf

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize(("own", "expected"), [(None, "8m"), ("1m", "1m")])
def test_batch_limit_defaults_when_unset_and_does_not_truncate_texts(
    spark, request, own, expected
):
    request.addfinalizer(lambda: spark.conf.unset(ARROW_BATCH_BYTES_KEY))
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    if own:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, own)
    lengths = spark.range(3, numPartitions=1).select(
        apply_text_udf(len, "int", repeat(col("id").cast("string"), 10**7))
    )
    assert [length for length, in lengths.collect()] == [10**7] * 3
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == expected
