SELECT r.source_id, b.row_no, b.position, b.gender, coalesce(s.cells, []) AS cells
FROM (SELECT * FROM releases SEMI JOIN sheet_rows USING (source_id, sheet)) r
JOIN {{layout_rows}} b ON b.year = r.year AND b.dataset = 'age_gender'
LEFT JOIN (SELECT DISTINCT * FROM sheet_rows) s
    ON s.source_id = r.source_id AND s.sheet = r.sheet AND s.row_no = b.row_no
