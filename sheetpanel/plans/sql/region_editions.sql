-- The region dataset as built from release week 20 and from release week 22.
WITH chosen AS (
    SELECT * EXCLUDE (edition)
    FROM (SELECT *, unnest([20, 22]) AS release_week FROM {{newest_release_cells}} WHERE dataset = 'region')
    WHERE year <> '2020' OR edition = release_week
), ids AS (
    SELECT DISTINCT release_week, publisher_id, label, reg_id FROM chosen WHERE year = '2020'
)
SELECT c.release_week, c.publisher_id, c.label AS reg_nm, c.week, c.deaths, c.year, i.reg_id
FROM chosen c
LEFT JOIN ids i ON i.release_week = c.release_week AND i.publisher_id = c.publisher_id
    AND i.label IS NOT DISTINCT FROM c.label
WHERE c.year <> '2020'
UNION ALL
SELECT release_week, publisher_id, label, week, deaths, year, reg_id FROM chosen WHERE year = '2020'
