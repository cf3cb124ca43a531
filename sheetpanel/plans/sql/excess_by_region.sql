SELECT publisher_id, reg_nm, week, deaths, baseline_years, baseline, deaths - baseline AS excess,
    100 * (deaths - baseline) / nullif(baseline, 0) AS excess_pct
FROM {{compared_counts}}
