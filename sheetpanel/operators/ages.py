"""Normalization of age labels from all years to the common age bands."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from sheetpanel.functions.ages import BANDS, LEGACY_LABELS, band_code, close_open_band
from sheetpanel.functions.aggregates import strict_sum
from sheetpanel.functions.labels import code_to_label, recode
from sheetpanel.functions.numbers import lenient_double
from sheetpanel.functions.text import trim_blanks
from sheetpanel.keys import AGE_FIGURE_KEY
from sheetpanel.operators.columns import derive_columns, derive_once
from sheetpanel.operators.reshape import split_column
from sheetpanel.operators.standing import standing
from sheetpanel.presets import CURRENT_YEAR


def with_age_band(df: DataFrame, label: Column) -> DataFrame:
    """Parse an age label into `age_lower` and `age_upper`, and add the matching `band_code` and `band`.

    The band depends only on the upper bound, so `10-19` maps entirely to `15-44`. Open-ended labels
    other than `90+` have no upper bound, so their band is null.
    """
    split_df = split_column(
        df.withColumn("_label", trim_blanks(label)), "_label", ["_lower", "_upper"]
    )
    bounds_df = derive_once(
        split_df,
        age_lower=lenient_double(col("_lower")),
        age_upper=lenient_double(col("_upper")),
    )
    return derive_columns(
        bounds_df.drop("_lower", "_upper"),
        age_upper=close_open_band(col("age_lower"), col("age_upper")),
        band_code=band_code(col("age_upper")),
        band=code_to_label(col("band_code"), BANDS),
    )


def with_common_age(df: DataFrame, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Replace `age` with its band for the current year, and with its canonical label for all other years."""
    is_current = col("year") == str(current_year)
    common_age = when(is_current, col("band")).otherwise(
        recode(col("age"), LEGACY_LABELS)
    )
    trimmed_df = df.withColumn("age", trim_blanks(col("age")))
    return (
        with_age_band(trimmed_df, when(is_current, col("age")))
        .withColumn("age", common_age)
        .select(*df.columns)
    )


def sum_by_band(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `deaths` grouped by `keys`. The total is null if any value in the group is null."""
    return rows.groupBy(*keys).agg(strict_sum("deaths").alias("deaths"))


def band_totals(figures: DataFrame) -> DataFrame:
    """Aggregate the latest figures by raw age and gender into totals per common age band, gender and week."""
    totals = sum_by_band(with_common_age(figures), AGE_FIGURE_KEY)
    return totals.select("publisher_id", "age", "gender", "week", "deaths", "year")


def harmonize_age_counts(age_counts: DataFrame) -> DataFrame:
    """Compute `band_totals` from the latest version of each figure in a feed."""
    return band_totals(standing(age_counts, AGE_FIGURE_KEY))
