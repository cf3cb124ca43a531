-- The standing yearly deaths and population estimates that have a name and a band.
WITH messages AS (
    SELECT 'deaths' AS measure, count_id, publisher_id, reg_nm, age, gender, year, deaths AS amount, issued_at
    FROM region_age_deaths
    UNION ALL
    SELECT 'persons', estimate_id, publisher_id, reg_nm, age, gender, year, persons, issued_at FROM population
), figures AS (
    SELECT * FROM messages
    QUALIFY row_number() OVER (
        PARTITION BY measure, publisher_id, reg_nm, age, gender, year ORDER BY issued_at DESC, count_id DESC
    ) = 1
), age_labels AS (
    SELECT DISTINCT age FROM figures
)
SELECT measure, publisher_id, reg_nm, gender, year, band, band_code, amount
FROM figures JOIN {{banded_labels}} USING (age)
WHERE reg_nm IS NOT NULL AND band IS NOT NULL
