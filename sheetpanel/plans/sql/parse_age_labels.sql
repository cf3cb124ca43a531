WITH age_labels AS (SELECT age, count(DISTINCT count_id) AS messages FROM age_counts GROUP BY age)
SELECT l.age, messages, age_lower, age_upper, band_code, band
FROM age_labels l JOIN {{banded_labels}} b ON b.age IS NOT DISTINCT FROM l.age
