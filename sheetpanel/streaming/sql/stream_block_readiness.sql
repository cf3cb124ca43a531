WITH needed AS (
    SELECT dataset, year, row_no FROM {{layout_rows}} UNION SELECT dataset, year, header_row FROM layouts
)
SELECT r.source_id, dataset, CAST(count(*) AS INTEGER) AS rows_needed, CAST(count(s.row_no) AS INTEGER) AS rows_seen,
    min(n.row_no) FILTER (s.row_no IS NULL) AS first_missing_row, count(s.row_no) = count(*) AS is_ready
FROM releases r
JOIN needed n ON n.year = r.year
LEFT JOIN (SELECT DISTINCT source_id, sheet, row_no FROM sheet_rows) s
    ON s.source_id = r.source_id AND s.sheet = r.sheet AND s.row_no = n.row_no
GROUP BY ALL
HAVING rows_seen > 0
