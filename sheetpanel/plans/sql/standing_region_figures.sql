-- The message that stands for each regional figure.
SELECT * FROM region_counts
QUALIFY row_number() OVER (
    PARTITION BY publisher_id, reg_nm, year, week ORDER BY issued_at DESC, count_id DESC
) = 1
