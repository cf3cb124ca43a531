"""Jobs that analyze the age and gender distribution of deaths."""

from pyspark.sql import DataFrame, SparkSession

from sheetpanel.analysis.demography import compute_age_shares, compute_sex_ratios
from sheetpanel.keys import AGE_FIGURE_KEY
from sheetpanel.models.ungrouping import estimate_fine_age_deaths
from sheetpanel.operators.ages import harmonize_age_counts
from sheetpanel.operators.standing import standing
from sheetpanel.plans.inputs import InputTables


def gender_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the male-to-female death ratio per age band and year, along with the previous year's ratio."""
    return compute_sex_ratios(
        harmonize_age_counts(InputTables(spark, data_dir).age_counts())
    )


def age_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each age band's share of weekly deaths in the current year and in the previous five years."""
    return compute_age_shares(
        harmonize_age_counts(InputTables(spark, data_dir).age_counts())
    )


def ungroup_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deaths for earlier years in the twenty fine-grained age bands reported only for the current year."""
    return estimate_fine_age_deaths(
        standing(InputTables(spark, data_dir).age_counts(), AGE_FIGURE_KEY)
    )
