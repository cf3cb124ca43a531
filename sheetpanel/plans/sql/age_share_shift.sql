WITH shares AS (
    SELECT publisher_id, week, age, year = '2020' AS is_current, CAST(sum(deaths) AS BIGINT) AS total,
        sum(sum(deaths)) OVER (PARTITION BY publisher_id, week, is_current) AS all_bands
    FROM {{harmonize_ages}}
    WHERE week IS NOT NULL AND deaths IS NOT NULL AND year BETWEEN '2015' AND '2020'
        AND age IN ('<1', '1-14', '15-44', '45-64', '65-74', '75-84', '85<')
    GROUP BY publisher_id, week, age, is_current
)
SELECT publisher_id, week, age, c.total AS deaths, c.total / nullif(c.all_bands, 0) AS share,
    coalesce(b.total, 0) / nullif(p.all_bands, 0) AS baseline_share
FROM (SELECT * FROM shares WHERE is_current) c
LEFT JOIN (SELECT * FROM shares WHERE NOT is_current) b USING (publisher_id, week, age)
LEFT JOIN (SELECT DISTINCT publisher_id, week, all_bands FROM shares WHERE NOT is_current) p
    USING (publisher_id, week)
