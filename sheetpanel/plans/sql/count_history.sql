WITH changes AS (
    SELECT * FROM (SELECT DISTINCT * FROM region_counts)
    WINDOW figure AS (PARTITION BY publisher_id, reg_nm, year, week ORDER BY issued_at, count_id)
    QUALIFY row_number() OVER figure = 1 OR deaths IS DISTINCT FROM lag(deaths) OVER figure
)
SELECT count_id, publisher_id, reg_nm, year, week, CAST(row_number() OVER figure AS INTEGER) AS version,
    deaths, issued_at AS valid_from, lead(issued_at) OVER figure AS valid_to
FROM changes
WINDOW figure AS (PARTITION BY publisher_id, reg_nm, year, week ORDER BY issued_at, count_id)
