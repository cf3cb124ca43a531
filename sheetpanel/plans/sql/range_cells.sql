-- The cells with text in each release's range under each layout, columns counted from the first with text.
SELECT r.source_id, l.dataset, c.row_no, c.txt, c.as_int,
    CAST(min(c.col) OVER in_range AS INTEGER) AS first_col,
    CAST(c.col - min(c.col) OVER in_range + 1 AS INTEGER) AS col_no,
    CAST(max(c.col) OVER in_range - min(c.col) OVER in_range + 1 AS INTEGER) AS width
FROM releases r
JOIN layouts l ON l.year = r.year
JOIN {{sheet_cells}} c ON c.source_id = r.source_id AND c.sheet = r.sheet
WHERE c.txt IS NOT NULL AND c.row_no BETWEEN l.header_row AND l.last_row
WINDOW in_range AS (PARTITION BY r.source_id, l.dataset)
