WITH sums AS (
    SELECT measure, publisher_id, reg_nm, year, band AS age,
        CASE WHEN count(amount) = count(*) AND min(amount) >= 0 THEN CAST(sum(amount) AS BIGINT) END AS total
    FROM {{banded_yearly_figures}}
    GROUP BY ALL
), standard(age, share) AS (
    VALUES ('<1', 0.01), ('1-14', 0.15), ('15-44', 0.38), ('45-64', 0.265),
        ('65-74', 0.105), ('75-84', 0.065), ('85<', 0.025)
), bands AS (
    SELECT publisher_id, reg_nm, year, age, share, d.total AS deaths, p.total AS persons
    FROM (SELECT DISTINCT publisher_id, reg_nm, year FROM sums WHERE measure = 'deaths')
    CROSS JOIN standard
    LEFT JOIN (SELECT * FROM sums WHERE measure = 'deaths') d USING (publisher_id, reg_nm, year, age)
    LEFT JOIN (SELECT * FROM sums WHERE measure = 'persons') p USING (publisher_id, reg_nm, year, age)
), with_all AS (
    SELECT * FROM bands
    UNION ALL
    SELECT publisher_id, reg_nm, year, 'all', NULL,
        CASE WHEN count(deaths) = 7 THEN CAST(sum(deaths) AS BIGINT) END,
        CASE WHEN count(persons) = 7 THEN CAST(sum(persons) AS BIGINT) END
    FROM bands
    GROUP BY publisher_id, reg_nm, year
), rated AS (
    SELECT *,
        CAST(persons AS DOUBLE) * if(year = '2020', 22, week(make_date(CAST(year AS INTEGER), 12, 28))) * 7 / 365.25
            AS person_years,
        100000 * deaths / nullif(person_years, 0) AS rate
    FROM with_all
)
SELECT publisher_id, reg_nm, year, age, deaths, persons, person_years, rate,
    CASE WHEN age = 'all' AND count(rate * share) OVER region_year = 7 THEN sum(rate * share) OVER region_year END
        AS standardized_rate
FROM rated
WINDOW region_year AS (PARTITION BY publisher_id, reg_nm, year)
