SELECT publisher_id, reg_nm, monday, deaths, avg(deaths) OVER centred AS mean_5w,
    CASE WHEN count(*) OVER past_year = 52 THEN CAST(sum(deaths) OVER past_year AS BIGINT) END AS total_52w
FROM {{dated_counts}}
WINDOW centred AS (
    PARTITION BY publisher_id, reg_nm ORDER BY monday
    RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 14 DAYS FOLLOWING
), past_year AS (
    PARTITION BY publisher_id, reg_nm ORDER BY monday RANGE BETWEEN INTERVAL 357 DAYS PRECEDING AND CURRENT ROW
)
