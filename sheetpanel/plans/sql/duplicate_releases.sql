WITH contents AS (
    SELECT source_id, sheet, list((row_no, col, txt) ORDER BY row_no, col) AS content
    FROM {{sheet_cells}}
    WHERE txt IS NOT NULL
    GROUP BY ALL
), alike AS (
    SELECT publisher_id, year, list(source_id ORDER BY published_at, source_id) AS ids
    FROM releases JOIN contents USING (source_id, sheet)
    GROUP BY publisher_id, year, content
)
SELECT unnest(ids) AS source_id, publisher_id, year, ids[1] AS original_id, len(ids) AS copies FROM alike
