WITH texts AS {{range_cells}},
slots AS (
    SELECT v.source_id, r.publisher_id, b.*,
        CAST(unnest(range(first_week_col, first_week_col + week_columns)) AS INTEGER) AS col_no
    FROM {{validate_blocks}} v
    JOIN releases r ON r.source_id = v.source_id
    JOIN {{layout_rows}} b ON b.dataset = v.dataset AND b.year = r.year
    WHERE status = 'ok'
), unique_in_row AS (
    SELECT * FROM texts QUALIFY count(*) OVER (PARTITION BY source_id, dataset, row_no, txt) = 1
)
SELECT s.source_id, s.dataset, s.row_no, s.col_no, s.publisher_id, s.year, n.txt AS label, i.txt AS reg_id,
    s.gender, h.as_int AS week, CAST(d.as_int AS BIGINT) AS deaths
FROM slots s
LEFT JOIN texts n ON n.source_id = s.source_id AND n.dataset = s.dataset
    AND n.row_no = s.row_no AND n.col_no = s.label_col
LEFT JOIN texts i ON i.source_id = s.source_id AND i.dataset = s.dataset
    AND i.row_no = s.row_no AND i.col_no = s.id_col
LEFT JOIN texts d ON d.source_id = s.source_id AND d.dataset = s.dataset
    AND d.row_no = s.row_no AND d.col_no = s.col_no
LEFT JOIN unique_in_row h ON h.source_id = s.source_id AND h.dataset = s.dataset
    AND h.row_no = s.header_row AND h.col_no = s.col_no
