WITH regions AS (
    SELECT publisher_id, reg_nm, CAST(sum(deaths) AS BIGINT) AS total, sum(baseline_total) AS earlier,
        first(week ORDER BY deaths DESC, week) AS peak_week
    FROM {{compared_counts}}
    WHERE baseline_years = 5
    GROUP BY ALL
)
SELECT publisher_id,
    CAST(row_number() OVER (PARTITION BY publisher_id ORDER BY total / earlier DESC, reg_nm) AS INTEGER) AS place,
    reg_nm, total AS deaths, earlier / 5 AS expected, total / (earlier / 5) AS ratio, peak_week
FROM regions
WHERE earlier > 0
QUALIFY place <= 3
