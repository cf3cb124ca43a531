"""Jobs that normalize deaths by population, to compare regions and years of different size and age structure."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, extract, lit

from sheetpanel.analysis import panel, rates
from sheetpanel.analysis.labels import (
    build_current_name_lookup,
    build_region_lineages,
    map_to_current_names,
)
from sheetpanel.keys import PUBLISHER_YEAR_KEY, REGION_KEY, REGION_FIGURE_KEY
from sheetpanel.operators.groups import (
    FIGURES_PER_TASK,
    fits_broadcast,
    aggregate_with_skew_handling,
)
from sheetpanel.operators.standing import get_latest_region_counts, standing
from sheetpanel.plans.inputs import InputTables
from sheetpanel.presets import GENDERS
from sheetpanel.session import materialize, run_concurrently
from sheetpanel.sources.tables import fingerprint_tables
from sheetpanel.sources.warehouse import Warehouse

PANEL_TABLE = "mortality_panel"

# Panel tasks get fewer rows than usual: they run up to three aggregations, each with a partial and a final phase.
GROUPINGS_PER_VALUE = 6


def standardized_death_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age-specific, crude and age-standardized death rates per 100,000 for each region and year."""
    return rates.standardize_rates(
        rates.compute_band_rates(*_load_yearly_tables(spark, data_dir), REGION_KEY)
    )


def life_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a life table for each region, year and gender."""
    by_gender = (
        df.filter(col("gender").isin(*GENDERS))
        for df in _load_yearly_tables(spark, data_dir)
    )
    return rates.build_life_tables(
        rates.compute_band_rates(*by_gender, [*REGION_KEY, "gender"])
    )


def decompose_death_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's yearly change in deaths into population size, ageing and mortality rate effects."""
    return rates.decompose_death_changes(
        rates.compute_band_rates(*_load_yearly_tables(spark, data_dir), REGION_KEY)
    )


def mortality_panel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a gap-free weekly panel of deaths, population and death rate, keyed by current region name.

    Three report tables accompany it: `_left_out` lists records with no name or no valid week, `_no_estimate`
    regions with no valid population estimate, and `_unmatched` population names that match no region.
    Rerunning on unchanged input files writes nothing.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    fingerprint = fingerprint_tables(spark, data_dir, ["region_counts", "population"])
    if warehouse.stamp(PANEL_TABLE) != fingerprint:
        _publish_panel(inputs, warehouse, fingerprint)
    return warehouse.load(PANEL_TABLE).drop("iso_year")


def _publish_panel(inputs: InputTables, warehouse: Warehouse, fingerprint: str) -> None:
    """Publish the reports and then the panel, so a fingerprinted panel always has its reports."""
    messages = inputs.region_counts()
    population = inputs.by_region("population")
    name_lookup = build_current_name_lookup(build_region_lineages(messages))
    series = panel.collect_weekly_series(
        _aggregate_weekly_deaths(
            messages, inputs.table("region_counts").count(), name_lookup
        )
    )
    estimates = panel.collect_valid_estimates(
        _aggregate_population_by_band(
            population, inputs.table("population").count(), name_lookup
        )
    )
    regions = materialize(series.join(estimates, REGION_KEY, "left"))
    excluded = (
        inputs.table("region_counts")
        .withColumn("reason", panel.exclusion_reason())
        .dropna(subset="reason")
    )
    reports = {
        f"{PANEL_TABLE}_left_out": standing(excluded, [*REGION_FIGURE_KEY, "reason"]),
        f"{PANEL_TABLE}_no_estimate": regions.filter(col("estimates").isNull()).select(
            *REGION_KEY
        ),
        f"{PANEL_TABLE}_unmatched": population.select(*REGION_KEY)
        .distinct()
        .join(name_lookup, REGION_KEY, "left_anti"),
    }
    run_concurrently(
        inputs.spark, lambda name: warehouse.publish(name, reports[name]), reports
    )
    panel_df = panel.build_panel_rows(regions).withColumn(
        "iso_year", extract(lit("yearofweek"), "monday")
    )
    warehouse.publish(PANEL_TABLE, panel_df, "iso_year", fingerprint)


def _aggregate_weekly_deaths(
    messages: DataFrame, row_count: int, name_lookup: DataFrame
) -> DataFrame:
    """Sum weekly deaths per region. One shuffle by publisher and year co-locates a week's rows for all its names."""

    def resolve_counts(df: DataFrame) -> DataFrame:
        return map_to_current_names(get_latest_region_counts(df), name_lookup)

    if fits_broadcast(name_lookup):
        return _aggregate_adaptively(
            messages,
            row_count,
            PUBLISHER_YEAR_KEY,
            lambda df: panel.aggregate_weekly_deaths(resolve_counts(df)),
        )
    # Too large to broadcast: the join reuses a shuffle by name, which separates a region's names, so sum afterwards.
    return panel.aggregate_weekly_deaths(
        _aggregate_adaptively(messages, row_count, REGION_KEY, resolve_counts)
    )


def _aggregate_population_by_band(
    population: DataFrame, row_count: int, name_lookup: DataFrame
) -> DataFrame:
    """Aggregate population by age band, partitioned by region name so only the yearly sums are shuffled again."""
    return _aggregate_adaptively(
        population,
        row_count,
        REGION_KEY,
        lambda df: map_to_current_names(
            rates.get_banded_figures(df, "persons"), name_lookup
        ),
    )


def _aggregate_adaptively(
    df: DataFrame,
    row_count: int,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `aggregate` with skew handling, or directly if `row_count` is too small to justify skew detection."""
    if row_count <= FIGURES_PER_TASK:
        return aggregate(df)
    return aggregate_with_skew_handling(
        df, keys, GROUPINGS_PER_VALUE * row_count, aggregate
    )


def _load_yearly_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        InputTables(spark, data_dir).by_region(name)
        for name in ("region_age_deaths", "population")
    ]
