-- One row per week cell of both wide tables, read as a count.
WITH long_rows AS (
    SELECT false AS is_recent, '' AS area_code, *
    FROM wide_legacy UNPIVOT INCLUDE NULLS (raw FOR heading IN (COLUMNS('^w[0-9]+$')))
    UNION ALL BY NAME
    SELECT true AS is_recent, *
    FROM wide_recent UNPIVOT INCLUDE NULLS (raw FOR heading IN (COLUMNS('^w[0-9]+$')))
), trimmed AS (
    SELECT *, trim(raw, ' ' || chr(9) || chr(10) || chr(13)) AS txt FROM long_rows
)
SELECT is_recent, publisher_id, area_code AS reg_id, area AS reg_nm, CAST(heading[2:] AS INTEGER) AS week,
    CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN CAST(try_cast(trunc(try_cast(txt AS DOUBLE)) AS INTEGER) AS BIGINT) END AS deaths,
    year
FROM trimmed
