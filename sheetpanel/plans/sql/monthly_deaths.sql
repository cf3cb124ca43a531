WITH daily AS (
    SELECT publisher_id, reg_nm, deaths AS weekly, CAST(date_trunc('month', monday + day_no) AS DATE) AS month_start
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS day_no FROM {{dated_counts}})
)
SELECT publisher_id, reg_nm, month_start, CAST(count(*) AS INTEGER) AS days_covered, sum(weekly) / 7 AS deaths,
    count(*) = day(last_day(month_start)) AS is_complete
FROM daily
GROUP BY publisher_id, reg_nm, month_start
