-- The message that stands for each figure by age and gender.
SELECT * FROM age_counts
QUALIFY row_number() OVER (
    PARTITION BY publisher_id, age, gender, year, week ORDER BY issued_at DESC, count_id DESC
) = 1
