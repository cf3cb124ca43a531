WITH names AS (
    SELECT * FROM {{region_lineage}}
), figures AS (
    SELECT *, CAST(date_trunc('week', make_date(CAST(year AS INTEGER), 1, 4)) AS DATE) + 7 * (week - 1) AS monday
    FROM {{standing_region_figures}} JOIN names USING (publisher_id, reg_nm)
    WHERE week BETWEEN 1 AND 53
), weeks AS (
    SELECT publisher_id, current_nm, monday,
        CASE WHEN count(deaths) = count(*) THEN CAST(sum(deaths) AS BIGINT) END AS deaths
    FROM figures
    WHERE isoyear(monday) = CAST(year AS INTEGER)
    GROUP BY publisher_id, current_nm, monday
), calendar AS (
    SELECT publisher_id, current_nm,
        CAST(unnest(generate_series(first_day, last_day, INTERVAL 7 DAY)) AS DATE) AS monday
    FROM (SELECT publisher_id, current_nm, min(monday) AS first_day, max(monday) AS last_day FROM weeks GROUP BY ALL)
), estimates AS (
    SELECT publisher_id, current_nm, make_date(CAST(year AS INTEGER), 7, 1) AS midyear,
        CAST(sum(amount) AS DOUBLE) AS total
    FROM {{banded_yearly_figures}} JOIN names USING (publisher_id, reg_nm)
    WHERE measure = 'persons'
    GROUP BY ALL
    HAVING count(DISTINCT band) = 7 AND count(amount) = count(*) AND min(amount) >= 0
), bracketed AS (
    SELECT publisher_id, current_nm, monday,
        max(midyear) FILTER (midyear <= monday + 3) AS day_before,
        min(midyear) FILTER (midyear > monday + 3) AS day_after,
        arg_max(total, midyear) FILTER (midyear <= monday + 3) AS total_before,
        arg_min(total, midyear) FILTER (midyear > monday + 3) AS total_after
    FROM calendar LEFT JOIN estimates USING (publisher_id, current_nm)
    GROUP BY ALL
)
SELECT publisher_id, current_nm AS reg_nm, monday, deaths,
    coalesce(
        total_before + (total_after - total_before) * (monday + 3 - day_before) / (day_after - day_before),
        total_before, total_after
    ) AS persons,
    100000 * deaths / nullif(persons, 0) AS rate
FROM bracketed LEFT JOIN weeks USING (publisher_id, current_nm, monday)
