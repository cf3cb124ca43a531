SELECT publisher_id, reg_nm, year, week, reg_id, deaths, issued_at, count_id FROM {{standing_region_figures}}
