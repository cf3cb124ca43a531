WITH bands AS (
    SELECT publisher_id, reg_nm, year, age, CAST(sum(persons) OVER region_year AS DOUBLE) AS n, persons / n AS s,
        rate / 100000 AS r
    FROM {{standardized_death_rates}}
    WHERE age <> 'all'
    WINDOW region_year AS (PARTITION BY publisher_id, reg_nm, year)
    QUALIFY count(rate) OVER region_year = 7
), split AS (
    SELECT b.publisher_id, b.reg_nm, b.year,
        sum(a.n * a.s * a.r) AS previous_deaths, sum(b.n * b.s * b.r) AS annual_deaths,
        sum((b.n - a.n) * ((a.s * a.r + b.s * b.r) / 3 + (a.s * b.r + b.s * a.r) / 6)) AS by_size,
        sum((b.s - a.s) * ((a.n * a.r + b.n * b.r) / 3 + (a.n * b.r + b.n * a.r) / 6)) AS by_ageing,
        sum((b.r - a.r) * ((a.n * a.s + b.n * b.s) / 3 + (a.n * b.s + b.n * a.s) / 6)) AS by_risk
    FROM bands a JOIN bands b USING (publisher_id, reg_nm, age)
    WHERE CAST(b.year AS INTEGER) = CAST(a.year AS INTEGER) + 1
    GROUP BY ALL
)
SELECT publisher_id, reg_nm, year, previous_deaths, annual_deaths, if(abs(by_size) > 1e-6, by_size, 0) AS size_effect,
    if(abs(by_ageing) > 1e-6, by_ageing, 0) AS ageing_effect, if(abs(by_risk) > 1e-6, by_risk, 0) AS risk_effect
FROM split
