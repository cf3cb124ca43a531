WITH counts AS (SELECT * FROM {{known_counts}} WHERE year = '2020'),
paired AS (
    SELECT c.publisher_id, c.reg_nm, c.week, o.week - c.week AS lag_weeks, c.deaths AS own, sum(o.deaths) AS rest
    FROM counts c JOIN counts o ON o.publisher_id = c.publisher_id
    WHERE o.reg_nm <> c.reg_nm AND abs(o.week - c.week) <= 3
    GROUP BY ALL
)
SELECT publisher_id, reg_nm, lag_weeks, CAST(count(*) AS INTEGER) AS pairs,
    CASE WHEN min(own) = max(own) OR min(rest) = max(rest) THEN NULL
        WHEN abs(corr(own, rest)) <= 1e-9 THEN 0
        ELSE corr(own, rest) END AS correlation
FROM paired
GROUP BY publisher_id, reg_nm, lag_weeks
HAVING count(*) >= 3
