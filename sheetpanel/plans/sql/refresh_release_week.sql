SELECT publisher_id, reg_nm, week, deaths, year, reg_id,
    count(*) FILTER (release_week = 20) AS copies_before,
    count(*) FILTER (release_week = 22) AS copies_after
FROM {{region_editions}}
GROUP BY ALL
HAVING copies_before <> copies_after
