"""Distribution of deaths by gender and age, computed from weekly totals for the standard age bands."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when, zeroifnull

from sheetpanel.analysis.excess import is_baseline_year
from sheetpanel.functions.ages import BANDS
from sheetpanel.presets import CURRENT_YEAR, GENDERS


def compute_sex_ratios(band_totals: DataFrame) -> DataFrame:
    """Compute the male-to-female death ratio per age and year, along with the prior year's, using weeks with both counts."""
    men, women = (
        F.max(when(col("gender") == gender, col("deaths"))) for gender in GENDERS
    )
    prior_year_window = (
        Window.partitionBy("publisher_id", "age")
        .orderBy(col("year").cast("int"))
        .rangeBetween(-1, -1)
    )
    return (
        band_totals.groupBy("publisher_id", "age", "year", "week")
        .agg(men.alias("men"), women.alias("women"))
        .dropna()
        .groupBy("publisher_id", "age", "year")
        .agg(
            count("*").cast("int").alias("weeks"),
            F.sum("men").alias("men"),
            F.sum("women").alias("women"),
        )
        .withColumn("ratio", try_divide("men", "women"))
        .withColumn("previous_ratio", F.max("ratio").over(prior_year_window))
    )


def compute_age_shares(band_totals: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Compute each age band's share of a publisher's weekly deaths in `year` and in the pooled baseline years."""

    def weekly_share(column: str) -> Column:
        weekly_total = F.sum(column).over(Window.partitionBy("publisher_id", "week"))
        return try_divide(zeroifnull(column), weekly_total)

    is_target_year = col("year") == str(year)
    return (
        band_totals.filter(
            (is_target_year | is_baseline_year(year))
            & col("age").isin(*BANDS)
            & col("week").isNotNull()
        )
        .groupBy("publisher_id", "week", "age")
        .agg(
            F.sum(when(is_target_year, col("deaths"))).alias("deaths"),
            F.sum(when(~is_target_year, col("deaths"))).alias("pooled"),
        )
        .withColumns(
            {"share": weekly_share("deaths"), "baseline_share": weekly_share("pooled")}
        )
        .filter(col("deaths").isNotNull())
        .drop("pooled")
    )
