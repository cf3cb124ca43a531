WITH typed AS (
    SELECT publisher_id, year, area AS reg_nm,
        try_cast(trunc(try_cast(regexp_extract(
            COLUMNS('^w([0-9]+)$'),
            '^[ \t\r\n]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\r\n]*$',
            1
        ) AS DOUBLE)) AS INTEGER) AS "week_\1"
    FROM wide_recent
), counted AS (
    SELECT *, CAST(list_count(list_value(*COLUMNS('^week_'))) AS INTEGER) AS filled_weeks FROM typed
)
SELECT *, filled_weeks >= 52 AS is_complete FROM counted
