"""Age-specific death rates, age-standardized rates, life tables, and decomposition of changes in deaths.

Each region and year is one row, with its seven age bands in a `bands` array ordered youngest first,
so calculations across bands need no further aggregation.
"""

from collections.abc import Sequence
from itertools import pairwise, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    concat,
    exp,
    expm1,
    forall,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from sheetpanel.functions.ages import BAND_STARTS, BANDS
from sheetpanel.functions.aggregates import strict_nonnegative_sum
from sheetpanel.functions.weeks import DAYS_PER_YEAR, weeks_in_year
from sheetpanel.keys import REGION_KEY, YEARLY_FIGURE_KEY
from sheetpanel.operators.ages import with_age_band
from sheetpanel.operators.columns import derive_once
from sheetpanel.operators.reshape import union_allow_missing_columns
from sheetpanel.operators.standing import standing
from sheetpanel.presets import CURRENT_YEAR, PUBLISHED_WEEKS

RATE_MULTIPLIER = 100_000

# Age band weights from the 2013 European Standard Population.
STANDARD_POPULATION_WEIGHTS = (0.01, 0.15, 0.38, 0.265, 0.105, 0.065, 0.025)

FACTORS = ("size", "ageing", "risk")
NEGLIGIBLE_EFFECT = 1e-6


def get_banded_figures(messages: DataFrame, value_col: str) -> DataFrame:
    """Return the current `value_col` and the `band_code` of each yearly figure with a region name and an age band."""
    named_messages = messages.withColumnRenamed("estimate_id", "count_id").filter(
        col("reg_nm").isNotNull()
    )
    banded = with_age_band(
        standing(named_messages, YEARLY_FIGURE_KEY, [value_col]), col("age")
    )
    return banded.filter(col("band_code").isNotNull()).select(
        *REGION_KEY, "gender", "year", "band_code", value_col
    )


def compute_band_rates(
    deaths: DataFrame, population: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build a `bands` array (`age`, `deaths`, `persons`, `person_years`, `rate`) per `keys` and year with death records.

    A sum is null if it has no inputs or any input is null or negative. Both tables share a single aggregation.
    """
    figures = union_allow_missing_columns(
        get_banded_figures(deaths, "deaths").withColumn("is_death", lit(True)),
        get_banded_figures(population, "persons").withColumn("is_death", lit(False)),
    )
    is_death = col("is_death")

    def aggregate_band(code: int, age: str) -> Column:
        in_band = col("band_code") == code
        sums = strict_nonnegative_sum(
            "deaths", in_band & is_death
        ), strict_nonnegative_sum("persons", in_band & ~is_death)
        return struct(
            lit(age).alias("age"), sums[0].alias("deaths"), sums[1].alias("persons")
        )

    counts = array(
        *(aggregate_band(code, age) for code, age in enumerate(BANDS, 1))
    ).alias("counts")
    yearly_counts = (
        figures.groupBy(*keys, "year")
        .agg(counts, bool_or(is_death).alias("has_deaths"))
        .filter("has_deaths")
    )
    bands = transform(
        "counts", lambda band: _band_rate_struct(band.age, band.deaths, band.persons)
    )
    return derive_once(yearly_counts, bands=bands).select(*keys, "year", "bands")


def standardize_rates(band_rates: DataFrame) -> DataFrame:
    """Return one row per age band, plus an `all` row that includes the age-standardized rate."""
    overall = _band_rate_struct(
        lit("all"),
        _total(col("bands.deaths"), "bigint"),
        _total(col("bands.persons"), "bigint"),
    )
    standardized_rate = when(
        col("age") == "all",
        _dot_product(col("bands.rate"), lit(list(STANDARD_POPULATION_WEIGHTS))),
    )
    exploded = band_rates.select("*", inline(concat("bands", array(overall))))
    return exploded.withColumn("standardized_rate", standardized_rate).drop("bands")


def build_life_tables(band_rates: DataFrame) -> DataFrame:
    """Compute `survivors` per 100,000 births and life expectancy (`years_left`) at the start of each age band.

    Assumes a constant hazard per band. Years with a missing rate or no deaths in the open-ended last band are dropped.
    """
    widths = [end - start for start, end in pairwise(BAND_STARTS)]
    rates = [col("bands.rate")[index] / RATE_MULTIPLIER for index in range(len(BANDS))]
    hazards = [rate * width for rate, width in zip(rates, widths)]
    life_expectancies = [1 / rates[-1]]
    for rate, width, hazard in reversed(list(zip(rates, widths, hazards))):
        years_in_band = when(rate > 0, -expm1(-hazard) / rate).otherwise(width)
        life_expectancies.insert(0, years_in_band + exp(-hazard) * life_expectancies[0])
    survivors = [
        RATE_MULTIPLIER * exp(-sum(hazards[:index], lit(0.0)))
        for index in range(len(BANDS))
    ]
    rows = (
        struct(
            lit(age).alias("age"),
            survivor_count.alias("survivors"),
            life_expectancy.alias("years_left"),
        )
        for age, survivor_count, life_expectancy in zip(
            BANDS, survivors, life_expectancies
        )
    )
    return (
        band_rates.filter(_has_all_rates() & (rates[-1] > 0))
        .select("*", inline(array(*rows)))
        .drop("bands")
    )


def decompose_death_changes(band_rates: DataFrame) -> DataFrame:
    """Decompose each region's year-over-year change in annualized deaths into the three `FACTORS`.

    A factor's effect is the change from advancing only that factor by one year, averaged over all
    orderings of the factors (Das Gupta, 1993). The effects sum to the total change.
    """
    population_size = _total(col("bands.persons"), "double")
    factor_struct = struct(
        col("year").cast("int").alias("year"),
        col("size"),
        transform("bands.persons", lambda persons: persons / col("size")).alias(
            "ageing"
        ),
        transform("bands.rate", lambda rate: rate / RATE_MULTIPLIER).alias("risk"),
    )
    yearly_factors = derive_once(
        band_rates.filter(_has_all_rates()), size=population_size
    ).select(*REGION_KEY, "year", factor_struct.alias("now"))
    with_previous = yearly_factors.withColumn(
        "before", lag("now").over(Window.partitionBy(*REGION_KEY).orderBy("year"))
    )

    def compute_deaths(updated: Sequence[str]) -> Column:
        population_size, age_shares, rates = (
            col("now" if factor in updated else "before")[factor] for factor in FACTORS
        )
        return population_size * _dot_product(age_shares, rates)

    def compute_effect(factor: str) -> Column:
        prefixes = [order[: order.index(factor)] for order in permutations(FACTORS)]
        return sum(
            compute_deaths([*updated, factor]) - compute_deaths(updated)
            for updated in prefixes
        ) / len(prefixes)

    effects = {f"{factor}_effect": compute_effect(factor) for factor in FACTORS}
    decomposed = derive_once(
        with_previous.filter(col("before.year") == col("now.year") - 1), **effects
    )
    thresholded_effects = (
        when(F.abs(name) > NEGLIGIBLE_EFFECT, col(name)).otherwise(0.0).alias(name)
        for name in effects
    )
    totals = compute_deaths([]).alias("previous_deaths"), compute_deaths(FACTORS).alias(
        "annual_deaths"
    )
    return decomposed.select(*REGION_KEY, "year", *totals, *thresholded_effects)


def _band_rate_struct(age: Column, deaths: Column, persons: Column) -> Column:
    weeks = when(col("year") == str(CURRENT_YEAR), PUBLISHED_WEEKS).otherwise(
        weeks_in_year(col("year"))
    )
    person_years = persons.cast("double") * weeks * 7 / DAYS_PER_YEAR
    fields = {
        "age": age,
        "deaths": deaths,
        "persons": persons,
        "person_years": person_years,
        "rate": try_divide(float(RATE_MULTIPLIER) * deaths, person_years),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _has_all_rates() -> Column:
    return forall("bands.rate", isnotnull)


def _total(values: Column, data_type: str) -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def _dot_product(left: Column, right: Column) -> Column:
    return _total(zip_with(left, right, lambda x, y: x * y), "double")
