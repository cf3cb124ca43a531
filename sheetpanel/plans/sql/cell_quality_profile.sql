WITH row_counts AS (
    SELECT publisher_id, sheet, count(DISTINCT source_id) AS sources,
        count(DISTINCT (source_id, row_no)) AS distinct_rows, count(*) AS stored_rows
    FROM sheet_rows
    GROUP BY ALL
), kinds AS (
    SELECT publisher_id, sheet, raw,
        CASE WHEN txt IS NULL THEN 'blank'
            WHEN regexp_full_match(txt, '[0-9]+') THEN 'digits'
            WHEN as_double IS NOT NULL THEN 'number'
            ELSE 'text' END AS kind
    FROM {{sheet_cells}}
)
SELECT publisher_id, sheet, sources, distinct_rows, stored_rows - distinct_rows AS repeated_rows,
    count(*) FILTER (kind = 'blank') AS blank_cells,
    count(*) FILTER (kind = 'digits') AS digit_cells,
    count(*) FILTER (kind = 'number') AS other_number_cells,
    count(*) FILTER (kind = 'text') AS text_cells,
    CAST(coalesce(max(length(raw)), 0) AS INTEGER) AS longest_cell
FROM row_counts LEFT JOIN kinds USING (publisher_id, sheet)
GROUP BY ALL
