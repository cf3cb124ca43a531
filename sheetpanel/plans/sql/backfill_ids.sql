WITH messages AS (
    SELECT DISTINCT count_id, publisher_id, reg_nm, week, deaths, year, reg_id FROM region_counts
)
SELECT * FROM messages WHERE year = '2020'
UNION ALL
SELECT m.* EXCLUDE (reg_id), i.reg_id
FROM messages m
LEFT JOIN (SELECT DISTINCT publisher_id, reg_nm, reg_id FROM messages WHERE year = '2020') i
    ON i.publisher_id = m.publisher_id AND i.reg_nm IS NOT DISTINCT FROM m.reg_nm
WHERE m.year <> '2020'
