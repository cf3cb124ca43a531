-- Every position of each release's rectangle under its region layout, blank ones included.
WITH texts AS (SELECT * FROM {{range_cells}} WHERE dataset = 'region'),
rectangle_rows AS (
    SELECT source_id, first_col, width, header_row,
        CAST(unnest(range(header_row, last_row + 1)) AS INTEGER) AS row_no
    FROM (SELECT DISTINCT source_id, dataset, first_col, width FROM texts)
    JOIN releases USING (source_id)
    JOIN layouts USING (dataset, year)
)
SELECT p.*, t.txt, t.as_int
FROM (SELECT *, CAST(unnest(range(1, width + 1)) AS INTEGER) AS col_no FROM rectangle_rows) p
LEFT JOIN texts t ON t.source_id = p.source_id AND t.row_no = p.row_no AND t.col_no = p.col_no
