WITH weekly AS (
    SELECT publisher_id, week, count(*) AS regions, sum(deaths) AS total, sum(round(60 * baseline)) AS sixtieths
    FROM {{compared_counts}}
    WHERE baseline_years > 0
    GROUP BY ALL
)
SELECT publisher_id, week, regions, CAST(total AS BIGINT) AS deaths,
    CAST(sum(total) OVER so_far AS BIGINT) AS cum_deaths,
    sum(sixtieths) OVER so_far / 60 AS cum_expected,
    round(cum_deaths - cum_expected, 2) + 0 AS cum_excess
FROM weekly
WINDOW so_far AS (PARTITION BY publisher_id ORDER BY week)
