"""Default parameters, plus the source URL and sheet layouts of the England and Wales data."""

from pyspark.sql import DataFrame, SparkSession

from sheetpanel.sources.schemas import SCHEMAS

# The first year covered, the year that is still being published, and its last published week.
FIRST_YEAR = 2010
CURRENT_YEAR = 2020
PUBLISHED_WEEKS = 22

# Which weekly release of the current year each dataset is built from.
RELEASE_WEEKS = {"region": 22, "age": 20, "age_gender": 22}
DATASETS = tuple(RELEASE_WEEKS)

# The latest release week to try when building all datasets from a single release.
LATEST_RELEASE_WEEK = 23

GENDERS = ("Men", "Women")

# Base URL of the Office for National Statistics (ONS) workbooks.
ONS_URL_PREFIX = (
    "https://www.ons.gov.uk/file?uri=%2fpeoplepopulationandcommunity%2fbirthsdeathsandmarriages"
    "%2fdeaths%2fdatasets%2fweeklyprovisionalfiguresondeathsregisteredinenglandandwales%2f"
)

# Row layout of the ONS sheets: the header row, the first rows of the all-persons, men, women
# and region blocks, and the number of age bands per block.
ONS_USUAL_ROWS = (4, 16, 25, 34, 43, 7)
ONS_ROWS_BY_YEAR = {
    2011: (4, 17, 26, 35, 44, 7),
    2014: (3, 16, 25, 34, 43, 7),
    2020: (5, 22, 44, 66, 87, 20),
}
ONS_REGIONS = 10
ONS_FIRST_YEAR_WITH_IDS = 2016


def ons_publishers(spark: SparkSession) -> DataFrame:
    """Build a `publishers` table containing only the ONS."""
    row = (1, "Office for National Statistics", ONS_URL_PREFIX, FIRST_YEAR)
    return spark.createDataFrame([row], SCHEMAS["publishers"])


def ons_layouts(spark: SparkSession) -> DataFrame:
    """Build the `layouts` table for the ONS workbooks."""
    rows = []
    for year in range(FIRST_YEAR, CURRENT_YEAR + 1):
        header_row, persons_start, men_start, women_start, region_start, num_bands = (
            ONS_ROWS_BY_YEAR.get(year, ONS_USUAL_ROWS)
        )
        id_col, label_col = (1, 2) if year >= ONS_FIRST_YEAR_WITH_IDS else (None, 1)
        base_layout = dict(
            year=str(year),
            header_row=header_row,
            label_col=label_col,
            first_week_col=label_col + 1,
        )
        gender_layout = dict(
            gap_first=men_start + num_bands,
            gap_last=women_start - 1,
            block_rows=num_bands,
            block_labels=GENDERS,
        )
        rows += [
            dict(
                base_layout,
                dataset="region",
                first_row=region_start,
                last_row=region_start + ONS_REGIONS - 1,
                id_col=id_col,
            ),
            dict(
                base_layout,
                dataset="age",
                first_row=persons_start,
                last_row=persons_start + num_bands - 1,
            ),
            dict(
                base_layout,
                dataset="age_gender",
                first_row=men_start,
                last_row=women_start + num_bands - 1,
                **gender_layout
            ),
        ]
    return spark.createDataFrame(rows, SCHEMAS["layouts"])
