SELECT source_id, row_no, first_col, list(txt ORDER BY col_no) AS cells FROM {{rectangle_cells}} GROUP BY ALL
