SELECT publisher_id, reg_id, reg_nm, week, deaths, year FROM {{wide_cells}}
