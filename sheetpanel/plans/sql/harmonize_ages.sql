WITH age_labels AS (SELECT DISTINCT age FROM age_counts)
SELECT publisher_id, CASE WHEN year = '2020' THEN band ELSE respelled END AS age, gender, week,
    CASE WHEN count(deaths) = count(*) THEN CAST(sum(deaths) AS BIGINT) END AS deaths, year
FROM {{standing_age_figures}} f JOIN {{banded_labels}} b ON b.age IS NOT DISTINCT FROM f.age
GROUP BY ALL
