SELECT txt AS cell, count(*) AS occurrences, CAST(sum(count(*)) OVER () AS BIGINT) AS total_items
FROM {{sheet_cells}}
WHERE txt IS NOT NULL AND as_double IS NULL
GROUP BY txt
QUALIFY occurrences * 1000 > total_items
