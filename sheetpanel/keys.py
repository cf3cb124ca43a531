"""Key columns that identify records, and ordering columns that determine the latest version."""

SHEET_KEY = ["source_id", "sheet"]
SHEET_ROW_KEY = [*SHEET_KEY, "row_no"]
BLOCK_KEY = ["source_id", "dataset"]

PUBLISHER_YEAR_KEY = ["publisher_id", "year"]
PUBLISHER_WEEK_KEY = [*PUBLISHER_YEAR_KEY, "week"]

# Names and IDs are scoped to a publisher. A figure is one weekly or yearly count.
REGION_KEY = ["publisher_id", "reg_nm"]
REGION_FIGURE_KEY = [*REGION_KEY, "year", "week"]
AGE_FIGURE_KEY = ["publisher_id", "age", "gender", "year", "week"]
YEARLY_FIGURE_KEY = [*REGION_KEY, "age", "gender", "year"]

# IDs are not assigned chronologically; they are only tie-breakers.
DOWNLOAD_ORDER = ["fetched_at", "source_id"]
RELEASE_ORDER = ["published_at", "source_id"]
ISSUE_ORDER = ["issued_at", "count_id"]
