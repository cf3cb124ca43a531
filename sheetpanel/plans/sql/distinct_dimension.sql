SELECT *, count(*) OVER (PARTITION BY publisher_id, reg_nm) AS ids_for_name
FROM (
    SELECT DISTINCT publisher_id, reg_nm, reg_id, year
    FROM region_counts
    QUALIFY year = max(year) OVER (PARTITION BY publisher_id)
)
