SELECT count_id, reg_nm,
    CASE WHEN reg_nm IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY reg_nm NULLS LAST) AS INTEGER) END AS level_code
FROM (SELECT DISTINCT count_id, reg_nm FROM region_counts)
