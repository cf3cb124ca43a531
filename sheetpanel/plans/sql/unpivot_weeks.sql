SELECT publisher_id, year, reg_id, reg_nm, week, deaths FROM {{wide_cells}} WHERE is_recent
