WITH totals AS (SELECT * FROM {{harmonize_ages}} WHERE deaths IS NOT NULL),
yearly AS (
    SELECT publisher_id, age, year, CAST(count(*) AS INTEGER) AS weeks,
        CAST(sum(m.deaths) AS BIGINT) AS men, CAST(sum(w.deaths) AS BIGINT) AS women,
        sum(m.deaths) / nullif(sum(w.deaths), 0) AS ratio
    FROM totals m JOIN totals w USING (publisher_id, age, year, week)
    WHERE m.gender = 'Men' AND w.gender = 'Women'
    GROUP BY ALL
)
SELECT y.*, p.ratio AS previous_ratio
FROM yearly y
LEFT JOIN yearly p ON p.publisher_id = y.publisher_id AND p.age = y.age
    AND CAST(p.year AS INTEGER) = CAST(y.year AS INTEGER) - 1
