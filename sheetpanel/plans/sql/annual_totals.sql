SELECT
    CASE grouping(year, publisher_id, reg_nm)
        WHEN 0 THEN 'region' WHEN 1 THEN 'publisher' WHEN 3 THEN 'year' ELSE 'all' END AS level,
    year, publisher_id, reg_nm, count(*) AS figures, count(*) - count(deaths) AS missing_figures,
    CAST(coalesce(sum(deaths), 0) AS BIGINT) AS known_deaths,
    CASE WHEN count(deaths) = count(*) THEN CAST(sum(deaths) AS BIGINT) END AS deaths
FROM {{standing_region_figures}}
GROUP BY ROLLUP (year, publisher_id, reg_nm)
