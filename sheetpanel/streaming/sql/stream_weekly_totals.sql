SELECT publisher_id, year, week, count(*) AS figures, count(*) - count(deaths) AS missing_figures,
    CAST(coalesce(sum(deaths), 0) AS BIGINT) AS known_deaths,
    CASE WHEN count(deaths) = count(*) THEN CAST(sum(deaths) AS BIGINT) END AS deaths
FROM {{standing_region_figures}}
GROUP BY ALL
