WITH years AS (
    SELECT publisher_id, url_prefix, unnest(range(first_year, 2021)) AS y FROM publishers WHERE url_prefix IS NOT NULL
)
SELECT publisher_id, dataset, CAST(y AS VARCHAR) AS year,
    url_prefix || y || '/publishedweek'
        || CASE WHEN y <= 2015 THEN '' WHEN y < 2020 THEN '52' WHEN dataset = 'age' THEN '20' ELSE '22' END
        || y || CASE WHEN y = 2020 THEN '.xlsx' ELSE '.xls' END AS url,
    CASE WHEN y <= 2015 THEN 'Weekly Figures ' ELSE 'Weekly figures ' END || y AS sheet,
    y = 2020 AS is_current
FROM (SELECT *, unnest(['region', 'age', 'age_gender']) AS dataset FROM years)
