WITH counts AS {{dated_counts}},
high AS (
    SELECT c.publisher_id, c.reg_nm, c.monday, c.deaths AS total
    FROM counts c
    JOIN counts b ON b.publisher_id = c.publisher_id AND b.reg_nm = c.reg_nm AND b.week = c.week
    WHERE CAST(c.year AS INTEGER) - CAST(b.year AS INTEGER) BETWEEN 1 AND 5
    GROUP BY ALL
    HAVING count(*) >= 3 AND bool_and(c.deaths > b.deaths)
)
SELECT publisher_id, reg_nm, min(monday) AS first_monday, CAST(count(*) AS INTEGER) AS weeks,
    CAST(sum(total) AS BIGINT) AS deaths, first(monday ORDER BY total DESC, monday) AS peak_monday
FROM (
    SELECT *, monday - CAST(7 * row_number() OVER (PARTITION BY publisher_id, reg_nm ORDER BY monday) AS INTEGER) AS run
    FROM high
)
GROUP BY publisher_id, reg_nm, run
HAVING count(*) >= 3
