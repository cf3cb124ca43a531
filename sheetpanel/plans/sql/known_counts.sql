-- The standing regional figures that have a name, a week and deaths.
SELECT * FROM {{standing_region_figures}} WHERE reg_nm IS NOT NULL AND week IS NOT NULL AND deaths IS NOT NULL
