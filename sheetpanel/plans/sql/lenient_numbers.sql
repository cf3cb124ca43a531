SELECT raw AS cell, count(*) AS occurrences, as_double, as_int
FROM {{sheet_cells}}
WHERE raw IS NOT NULL
GROUP BY ALL
