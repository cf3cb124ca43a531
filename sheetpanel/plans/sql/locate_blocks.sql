WITH summaries AS (
    SELECT source_id, sheet, row_no, arg_min(txt, col) AS lead_text, count(as_double) AS numbers
    FROM {{sheet_cells}}
    WHERE txt IS NOT NULL
    GROUP BY ALL
), headers AS (
    SELECT source_id, sheet, min(row_no) AS header_row FROM summaries WHERE lead_text = 'Week number' GROUP BY ALL
), data_rows AS (
    SELECT *, row_no - row_number() OVER (PARTITION BY source_id, sheet ORDER BY row_no) AS run
    FROM summaries JOIN headers USING (source_id, sheet)
    WHERE row_no > header_row AND numbers >= 3
)
SELECT source_id, sheet,
    CAST(row_number() OVER (PARTITION BY source_id, sheet ORDER BY run) AS INTEGER) AS block_no,
    header_row, min(row_no) AS first_row, max(row_no) AS last_row,
    arg_min(lead_text, row_no) AS first_text, arg_max(lead_text, row_no) AS last_text
FROM data_rows
GROUP BY source_id, sheet, header_row, run
