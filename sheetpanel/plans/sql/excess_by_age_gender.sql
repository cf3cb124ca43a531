WITH sums AS (
    SELECT publisher_id, age, gender, year, week, sum(deaths) AS total
    FROM {{age_datasets}}
    WHERE dataset = 'age_gender' AND age IS NOT NULL AND gender IS NOT NULL
        AND week IS NOT NULL AND deaths IS NOT NULL
    GROUP BY ALL
), baselines AS (
    SELECT publisher_id, age, gender, week, avg(total) AS baseline
    FROM sums
    WHERE year BETWEEN '2015' AND '2019'
    GROUP BY ALL
)
SELECT publisher_id, age, gender, CAST(count(*) AS INTEGER) AS weeks, CAST(sum(total) AS BIGINT) AS deaths,
    sum(round(60 * baseline)) / 60 AS expected, round(sum(total) - expected, 2) + 0 AS excess,
    sum(total) / nullif(expected, 0) AS ratio
FROM sums JOIN baselines USING (publisher_id, age, gender, week)
WHERE year = '2020'
GROUP BY publisher_id, age, gender
