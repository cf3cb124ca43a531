-- The known counts whose week exists in their ISO year, with its Monday.
SELECT *
FROM (
    SELECT *, CAST(date_trunc('week', make_date(CAST(year AS INTEGER), 1, 4)) AS DATE) + 7 * (week - 1) AS monday
    FROM {{known_counts}}
    WHERE week BETWEEN 1 AND 53
)
WHERE isoyear(monday) = CAST(year AS INTEGER)
