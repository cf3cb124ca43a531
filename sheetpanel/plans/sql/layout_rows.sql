-- Each layout's block rows, with their position and gender.
SELECT *,
    CASE WHEN position <= block_rows THEN block_labels[1] WHEN position > block_rows THEN block_labels[2] END AS gender
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY dataset, year ORDER BY row_no) AS INTEGER) AS position
    FROM (SELECT *, CAST(unnest(range(first_row, last_row + 1)) AS INTEGER) AS row_no FROM layouts)
    WHERE gap_first IS NULL OR gap_last IS NULL OR row_no NOT BETWEEN gap_first AND gap_last
)
