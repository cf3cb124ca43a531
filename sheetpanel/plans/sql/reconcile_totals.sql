WITH totals AS (
    SELECT source_id, week, publisher_id, year, dataset,
        CASE WHEN count(deaths) = count(*) THEN CAST(sum(deaths) AS BIGINT) END AS total
    FROM {{extract_blocks}}
    WHERE week IS NOT NULL
    GROUP BY ALL
), sides AS (
    SELECT source_id, week, publisher_id, year,
        max(total) FILTER (dataset = 'region') AS region_total,
        max(total) FILTER (dataset = 'age') AS age_total,
        max(total) FILTER (dataset = 'age_gender') AS age_gender_total
    FROM totals
    GROUP BY ALL
)
SELECT *, region_total - age_total AS region_gap, age_gender_total - age_total AS gender_gap,
    CASE WHEN region_gap <> 0 OR gender_gap <> 0 THEN 'differs'
        WHEN region_gap = 0 AND gender_gap = 0 THEN 'agrees'
        ELSE 'unknown' END AS status
FROM sides
