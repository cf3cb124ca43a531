SELECT publisher_id, reg_nm, week, count_id, deaths, baseline
FROM {{compared_counts}}
WHERE baseline_years >= 3 AND 2 * CAST(deaths AS HUGEINT) * baseline_years > 3 * baseline_total
