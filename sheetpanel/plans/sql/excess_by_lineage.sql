WITH counts AS (
    SELECT publisher_id, current_nm, year, week, CAST(sum(deaths) AS BIGINT) AS total
    FROM {{standing_region_figures}} JOIN {{region_lineage}} USING (publisher_id, reg_nm)
    WHERE week IS NOT NULL
    GROUP BY ALL
    HAVING count(deaths) = count(*)
)
SELECT publisher_id, current_nm AS reg_nm, week, c.total AS deaths,
    CAST(count(b.total) AS INTEGER) AS baseline_years, avg(b.total) AS baseline,
    c.total - avg(b.total) AS excess, 100 * (c.total - avg(b.total)) / nullif(avg(b.total), 0) AS excess_pct
FROM (SELECT * FROM counts WHERE year = '2020') c
LEFT JOIN (SELECT * FROM counts WHERE year BETWEEN '2015' AND '2019') b USING (publisher_id, current_nm, week)
GROUP BY publisher_id, current_nm, week, c.total
