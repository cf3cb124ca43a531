WITH figures AS (
    SELECT source_id, label AS reg_nm, week,
        CASE WHEN count(deaths) = count(*) THEN CAST(sum(deaths) AS BIGINT) END AS total
    FROM {{extract_blocks}}
    WHERE dataset = 'region' AND label IS NOT NULL AND week IS NOT NULL
    GROUP BY ALL
), successions AS (
    SELECT *, lag(source_id) OVER (PARTITION BY publisher_id, year ORDER BY published_at, source_id) AS previous_id
    FROM releases SEMI JOIN figures USING (source_id)
)
SELECT s.source_id, n.reg_nm, n.week, publisher_id, year, previous_id,
    o.total AS old_deaths, n.total AS new_deaths, n.total - o.total AS revision
FROM successions s
JOIN figures n ON n.source_id = s.source_id
JOIN figures o ON o.source_id = s.previous_id AND o.reg_nm = n.reg_nm AND o.week = n.week
WHERE o.total IS NOT NULL AND n.total IS DISTINCT FROM o.total
