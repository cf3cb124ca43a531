-- Each known count of 2020, with the counts of the same region and week in 2015 to 2019.
WITH counts AS {{known_counts}}
SELECT c.publisher_id, c.reg_nm, c.week, c.count_id, c.deaths,
    CAST(count(b.deaths) AS INTEGER) AS baseline_years, sum(b.deaths) AS baseline_total, avg(b.deaths) AS baseline
FROM (SELECT * FROM counts WHERE year = '2020') c
LEFT JOIN (SELECT * FROM counts WHERE year BETWEEN '2015' AND '2019') b
    ON b.publisher_id = c.publisher_id AND b.reg_nm = c.reg_nm AND b.week = c.week
GROUP BY ALL
