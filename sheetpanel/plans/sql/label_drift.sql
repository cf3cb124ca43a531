WITH uses AS (
    SELECT 'reg_nm' AS field, publisher_id, CAST(year AS INTEGER) AS y, reg_nm AS label
    FROM region_counts WHERE reg_nm IS NOT NULL
    UNION
    SELECT 'age', publisher_id, CAST(year AS INTEGER), age FROM age_counts WHERE age IS NOT NULL
), carried AS (
    SELECT field, publisher_id, y + 1 AS y, label FROM uses
), changes AS (
    SELECT *, 'added' AS drift FROM (FROM uses EXCEPT FROM carried)
    UNION ALL
    SELECT *, 'removed' FROM (FROM carried EXCEPT FROM uses)
)
SELECT field, publisher_id, printf('%04d', y) AS year, label, drift
FROM changes
SEMI JOIN uses USING (field, publisher_id, y)
SEMI JOIN carried USING (field, publisher_id, y)
