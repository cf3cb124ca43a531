"""Changes in region names and age group labels over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from sheetpanel.functions.aggregates import strict_sum
from sheetpanel.functions.weeks import year_to_string
from sheetpanel.keys import ISSUE_ORDER, REGION_KEY, REGION_FIGURE_KEY
from sheetpanel.operators.components import connected_components
from sheetpanel.operators.groups import (
    null_safe_join,
    broadcast_if_small,
    with_group_aggregates,
)
from sheetpanel.operators.reshape import union_tables
from sheetpanel.operators.spelling import fuzzy_match_names
from sheetpanel.presets import CURRENT_YEAR
from sheetpanel.session import materialize


def find_label_changes(**tables: DataFrame) -> DataFrame:
    """Find the labels that each publisher added or removed between consecutive years.

    Each keyword argument maps a label column name to its DataFrame. A year is compared only if the
    publisher has labels in both that year and the previous one.
    """
    group_keys = ["field", "publisher_id"]
    label_usage = union_tables(
        *(
            table.select(
                lit(field).alias("field"),
                "publisher_id",
                col(field).alias("label"),
                "year",
            )
            for field, table in tables.items()
        )
    )
    labels = materialize(
        label_usage.filter(col("label").isNotNull())
        .distinct()
        .groupBy(*group_keys, "label")
        .agg(collect_list(col("year").cast("int")).alias("used_in"))
    )
    years = (
        labels.withColumn("year", explode("used_in"))
        .groupBy(*group_keys)
        .agg(collect_set("year").alias("years"))
    )
    year = col("year")
    is_used = array_contains("used_in", year)
    was_used = array_contains("used_in", year - 1)
    return (
        null_safe_join(labels, years, group_keys)
        .withColumn("year", explode("years"))
        .filter(array_contains("years", year - 1) & (is_used != was_used))
        .select(
            *group_keys,
            year_to_string(year).alias("year"),
            "label",
            when(is_used, "added").otherwise("removed").alias("drift"),
        )
    )


def find_retired_names(
    region_counts: DataFrame, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Find region names a publisher does not use in `current_year` and fuzzy-match each to its closest current name."""
    year_no = col("year").cast("int")
    names = materialize(
        _filter_named_regions(region_counts)
        .groupBy(*REGION_KEY)
        .agg(
            year_to_string(F.min(year_no)).alias("first_year"),
            year_to_string(F.max(year_no)).alias("last_year"),
            bool_or(year_no == current_year).alias("is_current"),
        )
    )
    retired = names.filter(~col("is_current")).drop("is_current")
    best_matches = fuzzy_match_names(
        retired, names.filter("is_current"), "publisher_id", "reg_nm"
    )
    return retired.join(best_matches, REGION_KEY, "left")


def build_region_lineages(region_counts: DataFrame) -> DataFrame:
    """Assign each region name to a lineage: a connected component of names linked by shared region IDs."""
    last_seen = F.max(struct("year", "week", *ISSUE_ORDER)).alias("last_seen")
    name_id_pairs = materialize(
        _filter_named_regions(region_counts)
        .groupBy(*REGION_KEY, "reg_id")
        .agg(last_seen)
    )
    # Linking each name to one representative per ID gives the same components as linking all pairs.
    edges = with_group_aggregates(
        name_id_pairs.filter(col("reg_id").isNotNull()),
        ["publisher_id", "reg_id"],
        other=F.min("reg_nm"),
    )
    components = connected_components(
        edges.withColumnRenamed("reg_nm", "node"), "publisher_id"
    )
    names = materialize(
        name_id_pairs.groupBy(*REGION_KEY)
        .agg(F.max("last_seen").alias("last_seen"))
        .join(components.withColumnRenamed("node", "reg_nm"), REGION_KEY, "left")
        .withColumn("lineage_nm", coalesce("root", "reg_nm"))
    )
    return with_group_aggregates(
        names,
        ["publisher_id", "lineage_nm"],
        lineage_size=count("*"),
        current_nm=max_by("reg_nm", "last_seen"),
    ).select(*REGION_KEY, "lineage_nm", "lineage_size", "current_nm")


def build_current_name_lookup(lineages: DataFrame) -> DataFrame:
    """Build a lookup table from region name to `current_nm`, given the output of `build_region_lineages`."""
    return broadcast_if_small(lineages.select(*REGION_KEY, "current_nm"))


def map_to_current_names(df: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Replace region names with the current names from `build_current_name_lookup`, dropping unmatched rows."""
    return (
        df.join(name_lookup, REGION_KEY)
        .withColumn("reg_nm", col("current_nm"))
        .drop("current_nm")
    )


def aggregate_by_current_name(figures: DataFrame, lineages: DataFrame) -> DataFrame:
    """Sum weekly figures per lineage from `build_region_lineages`. A sum is null if any figure is suppressed."""
    return (
        map_to_current_names(figures, build_current_name_lookup(lineages))
        .groupBy(*REGION_FIGURE_KEY)
        .agg(strict_sum("deaths").alias("deaths"))
    )


def _filter_named_regions(region_counts: DataFrame) -> DataFrame:
    return region_counts.filter(col("reg_nm").isNotNull())
