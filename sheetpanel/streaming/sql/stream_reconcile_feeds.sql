WITH by_region AS (
    SELECT publisher_id, year, week,
        CASE WHEN count(deaths) = count(*) THEN CAST(sum(deaths) AS BIGINT) END AS region_total
    FROM {{standing_region_figures}}
    GROUP BY ALL
), by_age AS (
    SELECT publisher_id, year, week,
        CASE WHEN count(deaths) = count(*) THEN CAST(sum(deaths) AS BIGINT) END AS age_total
    FROM {{standing_age_figures}}
    GROUP BY ALL
)
SELECT publisher_id, year, week, region_total, age_total, region_total - age_total AS gap
FROM by_region FULL JOIN by_age USING (publisher_id, year, week)
WHERE week IS NOT NULL
