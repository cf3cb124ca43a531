WITH counted AS (
    SELECT *,
        count(txt) OVER (PARTITION BY source_id, row_no, txt) = 1 AS is_unique,
        count(CASE WHEN row_no > header_row THEN txt END) OVER (PARTITION BY source_id, col_no) AS filled_cells
    FROM {{rectangle_cells}}
)
SELECT source_id, col_no, CASE WHEN is_unique THEN txt ELSE concat(txt, '...', col_no) END AS col_name,
    CASE WHEN is_unique THEN as_int END AS week, filled_cells
FROM counted
WHERE row_no = header_row
