SELECT publisher_id, reg_nm, week,
    max(deaths) FILTER (year = '2010') AS y2010,
    max(deaths) FILTER (year = '2011') AS y2011,
    max(deaths) FILTER (year = '2012') AS y2012,
    max(deaths) FILTER (year = '2013') AS y2013,
    max(deaths) FILTER (year = '2014') AS y2014,
    max(deaths) FILTER (year = '2015') AS y2015,
    max(deaths) FILTER (year = '2016') AS y2016,
    max(deaths) FILTER (year = '2017') AS y2017,
    max(deaths) FILTER (year = '2018') AS y2018,
    max(deaths) FILTER (year = '2019') AS y2019,
    max(deaths) FILTER (year = '2020') AS y2020
FROM {{known_counts}}
GROUP BY ALL
