-- The long rows of the newest release per publisher and year and, in 2020, release week (`edition`).
SELECT b.*, r.edition
FROM {{extract_blocks}} b
JOIN (
    SELECT source_id, CASE WHEN year = '2020' THEN release_week END AS edition
    FROM releases
    QUALIFY row_number() OVER (PARTITION BY publisher_id, year, edition ORDER BY published_at DESC, source_id DESC) = 1
) r ON r.source_id = b.source_id
