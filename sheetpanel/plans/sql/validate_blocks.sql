WITH pairs AS {{resolve_layout}},
filled AS (
    SELECT DISTINCT source_id, dataset, row_no, width
    FROM {{range_cells}} JOIN pairs USING (source_id, dataset)
    WHERE col_no >= first_week_col
), bad AS (
    SELECT source_id, dataset, min(row_no) AS bad_row
    FROM pairs JOIN {{layout_rows}} USING (dataset, year)
    ANTI JOIN filled USING (source_id, dataset, row_no)
    GROUP BY ALL
), checked AS (
    SELECT p.source_id, p.dataset, bad_row, h.width - p.first_week_col + 1 AS weeks,
        CASE WHEN NOT has_layout THEN 'no_layout'
            WHEN s.sheet IS NULL THEN 'no_sheet'
            WHEN h.row_no IS NULL THEN 'no_header'
            WHEN bad_row IS NOT NULL THEN 'short_block'
            ELSE 'ok' END AS status
    FROM pairs p
    LEFT JOIN (SELECT DISTINCT source_id, sheet FROM sheet_rows) s ON s.source_id = p.source_id AND s.sheet = p.sheet
    LEFT JOIN filled h ON h.source_id = p.source_id AND h.dataset = p.dataset AND h.row_no = p.header_row
    LEFT JOIN bad b ON b.source_id = p.source_id AND b.dataset = p.dataset
)
SELECT source_id, dataset, status,
    CASE WHEN status = 'short_block' THEN bad_row END AS first_bad_row,
    CASE WHEN status = 'ok' THEN weeks END AS week_columns
FROM checked
