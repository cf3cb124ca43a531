WITH snapshots AS (
    SELECT *
    FROM (SELECT *, unnest([DATE '2020-04-01', DATE '2020-05-01', DATE '2020-06-01']) AS as_of FROM region_counts)
    WHERE received_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, publisher_id, reg_nm, year, week ORDER BY issued_at DESC, count_id DESC
    ) = 1
)
SELECT as_of, publisher_id, year, week, count(*) AS figures,
    CAST(coalesce(sum(deaths), 0) AS BIGINT) AS known_deaths,
    CASE WHEN count(deaths) = count(*) THEN CAST(sum(deaths) AS BIGINT) END AS deaths
FROM snapshots
GROUP BY ALL
