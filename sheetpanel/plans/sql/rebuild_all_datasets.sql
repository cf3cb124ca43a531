SELECT dataset, publisher_id, reg_nm, reg_id, age, gender, week, deaths, year
FROM (
    SELECT 'region' AS dataset, * FROM {{region_editions}} WHERE release_week = 22
    UNION ALL BY NAME
    SELECT * FROM {{age_datasets}}
)
