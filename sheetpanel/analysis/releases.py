"""Checks within a release, and comparisons between the releases of one publisher and year.

Cut blocks are partitioned by sheet, so sums that are grouped by sheet need no further shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    exists,
    explode,
    isnotnull,
    lit,
    min_by,
    struct,
    transform,
    when,
    xxhash64,
)

from sheetpanel.functions.aggregates import strict_sum
from sheetpanel.functions.cells import last_text_column
from sheetpanel.functions.text import trim_blanks
from sheetpanel.keys import PUBLISHER_YEAR_KEY, RELEASE_ORDER, SHEET_KEY
from sheetpanel.operators.blocks import unpivot_blocks
from sheetpanel.operators.columns import derive_once
from sheetpanel.operators.groups import with_group_aggregates
from sheetpanel.operators.ordering import with_lag
from sheetpanel.presets import DATASETS, GENDERS
from sheetpanel.session import materialize


def find_duplicate_releases(releases: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Each release with the first release of its publisher and year whose sheet says the same.

    A sheet stands for the trimmed texts at their positions. Rows are hashed to 128 bits where they
    are read, and the hashes of a sheet's distinct rows combine in any order, so no cell is shuffled.
    """
    halves = ["digest_1", "digest_2"]
    # A hash passes over nulls, so blanks become empty text, which keeps later cells in their place.
    up_to_last_text = F.slice("cells", 1, last_text_column(col("cells")))
    texts = transform(
        up_to_last_text, lambda cell: coalesce(trim_blanks(cell), lit(""))
    )
    digests = (
        derive_once(sheet_rows, texts=texts)
        .filter(col("texts").isNotNull())
        .select(
            *SHEET_KEY,
            *(xxhash64(lit(half), "row_no", "texts").alias(half) for half in halves),
        )
        .distinct()
        .groupBy(*SHEET_KEY)
        .agg(*(bit_xor(half).alias(half) for half in halves))
    )
    return with_group_aggregates(
        materialize(
            releases.join(digests, SHEET_KEY).select(
                *PUBLISHER_YEAR_KEY, *RELEASE_ORDER, *halves
            )
        ),
        [*PUBLISHER_YEAR_KEY, *halves],
        original_id=min_by("source_id", struct(*RELEASE_ORDER)),
        copies=count("*"),
    ).select("source_id", *PUBLISHER_YEAR_KEY, "original_id", "copies")


def find_revised_figures(region_blocks: DataFrame) -> DataFrame:
    """The figures that a release changed or withdrew, against the last release before it with figures."""
    has_figures = exists("body.label", isnotnull) & exists("weeks", isnotnull)
    blocks = materialize(region_blocks.filter(has_figures))
    releases = blocks.select(*PUBLISHER_YEAR_KEY, *RELEASE_ORDER)
    pairs = with_lag(
        releases, PUBLISHER_YEAR_KEY, RELEASE_ORDER, "source_id", "previous_id"
    )
    contents = blocks.select(
        col("source_id").alias("side_id"), "first_week_col", "weeks", "body"
    )
    # Both sides of a pair travel as whole blocks, and become cells only where they meet.
    sides = (
        pairs.filter(col("previous_id").isNotNull())
        .withColumn("side_id", explode(array("previous_id", "source_id")))
        .hint("shuffle_hash")
        .join(contents, "side_id")
        .repartition("source_id")
    )
    is_new = col("side_id") == col("source_id")
    old = col("old_deaths")
    new = col("new_deaths")
    return (
        _labelled_cells(sides)
        .groupBy(
            "source_id",
            col("label").alias("reg_nm"),
            "week",
            *PUBLISHER_YEAR_KEY,
            "previous_id",
        )
        .agg(
            strict_sum("deaths", ~is_new).alias("old_deaths"),
            strict_sum("deaths", is_new).alias("new_deaths"),
            bool_or(is_new).alias("is_still_listed"),
        )
        .filter(col("is_still_listed") & old.isNotNull() & ~old.eqNullSafe(new))
        .drop("is_still_listed")
        .withColumn("revision", new - old)
    )


def reconcile_block_totals(blocks: DataFrame) -> DataFrame:
    """Per release and week: the total of each dataset's block, and how far they are from the total by age."""
    totals = (
        strict_sum("deaths", col("dataset") == name).alias(f"{name}_total")
        for name in DATASETS
    )
    agrees = (col("region_gap") == 0) & (col("gender_gap") == 0)
    return (
        unpivot_blocks(blocks)
        .filter(col("week").isNotNull())
        .groupBy(*SHEET_KEY, "week", *PUBLISHER_YEAR_KEY)
        .agg(*totals)
        .drop("sheet")
        .withColumn("region_gap", col("region_total") - col("age_total"))
        .withColumn("gender_gap", col("age_gender_total") - col("age_total"))
        .withColumn(
            "status",
            when(agrees, "agrees").when(~agrees, "differs").otherwise("unknown"),
        )
    )


def find_gender_mismatches(blocks: DataFrame) -> DataFrame:
    """The age labels and weeks of a release in which men and women do not add up to everyone."""

    def total(gender: str) -> Column:
        return strict_sum(
            "deaths", (col("dataset") == "age_gender") & (col("gender") == gender)
        )

    men, women = GENDERS
    return (
        _labelled_cells(blocks)
        .groupBy(*SHEET_KEY, col("label").alias("age"), "week", *PUBLISHER_YEAR_KEY)
        .agg(
            strict_sum("deaths", col("dataset") == "age").alias("persons"),
            total(men).alias("men"),
            total(women).alias("women"),
        )
        .withColumn("gap", col("men") + col("women") - col("persons"))
        .filter(col("gap") != 0)
        .drop("sheet")
    )


def _labelled_cells(blocks: DataFrame) -> DataFrame:
    return unpivot_blocks(blocks).filter(
        col("label").isNotNull() & col("week").isNotNull()
    )
