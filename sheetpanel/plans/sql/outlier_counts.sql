SELECT publisher_id, reg_nm, year, week, deaths,
    CAST(count(*) OVER around AS INTEGER) AS neighbours,
    median(CAST(deaths AS DOUBLE)) OVER around AS local_median
FROM {{dated_counts}}
WINDOW around AS (
    PARTITION BY publisher_id, reg_nm ORDER BY monday
    RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 28 DAYS FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY neighbours >= 4 AND deaths > 2 * local_median + 10
