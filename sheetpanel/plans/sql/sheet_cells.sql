-- Every cell of the distinct sheet rows: raw, trimmed and read as a number.
WITH raw_cells AS (
    SELECT source_id, publisher_id, sheet, row_no, unnest(cells) AS raw, generate_subscripts(cells, 1) AS col
    FROM (SELECT DISTINCT * FROM sheet_rows)
), trimmed AS (
    SELECT *, nullif(trim(raw, ' ' || chr(9) || chr(10) || chr(13)), '') AS txt FROM raw_cells
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(txt AS DOUBLE)) THEN try_cast(txt AS DOUBLE) END AS as_double
    FROM trimmed
)
SELECT *, try_cast(trunc(as_double) AS INTEGER) AS as_int FROM parsed
