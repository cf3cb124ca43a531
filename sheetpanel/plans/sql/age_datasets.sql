-- The datasets by age and by age and gender. Before 2020, each cell is a group of its own.
WITH chosen AS (
    SELECT * REPLACE (CASE WHEN dataset = 'age_gender' THEN gender END AS gender)
    FROM {{newest_release_cells}}
    WHERE dataset IN ('age', 'age_gender')
        AND (year <> '2020' OR edition = CASE dataset WHEN 'age' THEN 20 ELSE 22 END)
), age_labels AS (
    SELECT DISTINCT label AS age FROM chosen
)
SELECT dataset, publisher_id, CASE WHEN year = '2020' THEN band ELSE respelled END AS age, gender, week,
    CASE WHEN count(deaths) = count(*) THEN CAST(sum(deaths) AS BIGINT) END AS deaths, year,
    CASE WHEN year <> '2020' THEN (row_no, col_no) END AS cell
FROM chosen JOIN {{banded_labels}} b ON b.age IS NOT DISTINCT FROM label
GROUP BY ALL
