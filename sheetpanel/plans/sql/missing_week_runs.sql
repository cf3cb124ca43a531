SELECT publisher_id, reg_nm, monday + 7 AS first_monday, next_monday - 7 AS last_monday,
    CAST((next_monday - monday) // 7 - 1 AS INTEGER) AS weeks
FROM (
    SELECT *, lead(monday) OVER (PARTITION BY publisher_id, reg_nm ORDER BY monday) AS next_monday
    FROM {{dated_counts}}
)
WHERE next_monday - monday > 7
