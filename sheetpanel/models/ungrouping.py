"""Disaggregation of prior years' seven common age bands into the current year's twenty fine bands."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    size,
    struct,
    try_element_at,
    zeroifnull,
)

from sheetpanel.functions.ages import fine_band, fine_bands_in
from sheetpanel.operators.ages import band_totals, sum_by_band, with_age_band
from sheetpanel.operators.groups import null_safe_join, broadcast_if_small
from sheetpanel.presets import CURRENT_YEAR
from sheetpanel.session import materialize

GROUP_KEYS = ["age", "gender"]
SERIES_KEYS = ["publisher_id", *GROUP_KEYS]

# Prior weight, in deaths, for shrinking each publisher's shares toward the pooled shares.
PRIOR_DEATHS = 200


def estimate_fine_age_deaths(
    figures: DataFrame, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Disaggregate each historical count for a common band `age` into one `estimate` per `fine_age`.

    Each fine band's `share` is estimated from the current year, per publisher and gender. Shares based
    on fewer deaths are shrunk more toward the pooled share of all publishers, and are uniform if there
    is no data. The estimates for a band and week sum to `band_deaths`, and are null if it is null.
    """
    fine_totals = materialize(
        _sum_fine_band_deaths(figures.filter(col("year") == str(current_year)))
    )
    history = band_totals(figures.filter(col("year") < str(current_year)))
    history = null_safe_join(
        history,
        _aggregate_by_fine_age(fine_totals, SERIES_KEYS, "own"),
        SERIES_KEYS,
        "left",
    )
    history = null_safe_join(
        history,
        broadcast_if_small(_aggregate_by_fine_age(fine_totals, GROUP_KEYS, "pooled")),
        GROUP_KEYS,
        "left",
    )

    num_fine_bands = size("parts")
    pooled_share = _smoothed_share(
        "pooled", prior_share=1 / num_fine_bands, prior_deaths=num_fine_bands
    )
    return (
        history.withColumn("parts", fine_bands_in(col("age")))
        .withColumn("fine_age", explode("parts"))
        .withColumn("share", _smoothed_share("own", pooled_share, lit(PRIOR_DEATHS)))
        .select(
            *SERIES_KEYS,
            "fine_age",
            "year",
            "week",
            col("deaths").alias("band_deaths"),
            "share",
        )
        .withColumn("estimate", col("band_deaths") * col("share"))
    )


def _sum_fine_band_deaths(current_figures: DataFrame) -> DataFrame:
    """Sum deaths per fine band, using only weeks where every fine band in its common band has a known count."""
    labelled = with_age_band(current_figures, col("age")).withColumns(
        {"age": col("band"), "fine_age": fine_band(col("age_lower"), col("age_upper"))}
    )
    return (
        sum_by_band(labelled, [*SERIES_KEYS, "week", "fine_age"])
        .filter(
            col("fine_age").isNotNull() & col("week").isNotNull() & (col("deaths") >= 0)
        )
        .withColumn(
            "known_parts", count("*").over(Window.partitionBy(*SERIES_KEYS, "week"))
        )
        .filter(col("known_parts") == size(fine_bands_in(col("age"))))
        .transform(sum_by_band, [*SERIES_KEYS, "fine_age"])
    )


def _aggregate_by_fine_age(
    fine_totals: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Aggregate by `keys` into a struct holding a map of `deaths` per fine band and their `total`."""
    deaths_by_band = map_from_entries(collect_list(struct("fine_age", "deaths")))
    summary = struct(deaths_by_band.alias("deaths"), F.sum("deaths").alias("total"))
    return (
        sum_by_band(fine_totals, [*keys, "fine_age"])
        .groupBy(*keys)
        .agg(summary.alias(output_col))
    )


def _smoothed_share(
    summary_col: str, prior_share: Column, prior_deaths: Column
) -> Column:
    observed = zeroifnull(try_element_at(f"{summary_col}.deaths", "fine_age"))
    return (observed + prior_deaths * prior_share) / (
        zeroifnull(f"{summary_col}.total") + prior_deaths
    )
