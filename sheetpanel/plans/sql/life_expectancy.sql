WITH sums AS (
    SELECT measure, publisher_id, reg_nm, gender, year, band, band_code, CAST(sum(amount) AS DOUBLE) AS total
    FROM {{banded_yearly_figures}}
    WHERE gender IN ('Men', 'Women')
    GROUP BY ALL
    HAVING count(amount) = count(*) AND min(amount) >= 0
), risks AS (
    SELECT publisher_id, reg_nm, gender, year, band, band_code, [1, 14, 30, 20, 10, 10, 0][band_code] AS width,
        d.total / (p.total * if(year = '2020', 22, week(make_date(CAST(year AS INTEGER), 12, 28))) * 7 / 365.25) AS m
    FROM (SELECT * FROM sums WHERE measure = 'deaths') d
    JOIN (SELECT * FROM sums WHERE measure = 'persons' AND total > 0) p
        USING (publisher_id, reg_nm, gender, year, band, band_code)
), entered AS (
    SELECT *, sum(m * width) OVER (cohort ORDER BY band_code) - m * width AS hazard,
        CASE WHEN band_code = 7 THEN 1 / m WHEN m = 0 THEN width ELSE (1 - exp(-m * width)) / m END AS lived
    FROM risks
    WINDOW cohort AS (PARTITION BY publisher_id, reg_nm, gender, year)
    QUALIFY count(*) FILTER (band_code < 7 OR m > 0) OVER cohort = 7
)
SELECT publisher_id, reg_nm, gender, year, own.band AS age, 100000 * exp(-own.hazard) AS survivors,
    sum(exp(own.hazard - later.hazard) * later.lived) AS years_left
FROM entered own JOIN entered later USING (publisher_id, reg_nm, gender, year)
WHERE later.band_code >= own.band_code
GROUP BY ALL
