WITH totals AS (
    SELECT source_id, label AS age, week, publisher_id, year,
        CASE dataset WHEN 'age' THEN 'everyone' WHEN 'age_gender' THEN gender END AS whose,
        CASE WHEN count(deaths) = count(*) THEN CAST(sum(deaths) AS BIGINT) END AS total
    FROM {{extract_blocks}}
    WHERE label IS NOT NULL AND week IS NOT NULL
    GROUP BY ALL
), sides AS (
    SELECT source_id, age, week, publisher_id, year,
        max(total) FILTER (whose = 'everyone') AS persons,
        max(total) FILTER (whose = 'Men') AS men,
        max(total) FILTER (whose = 'Women') AS women
    FROM totals
    GROUP BY ALL
)
SELECT *, men + women - persons AS gap FROM sides WHERE men + women <> persons
