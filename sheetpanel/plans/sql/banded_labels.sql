-- Bounds, band and respelling of each label in `age_labels`, which the enclosing statement defines.
WITH pieces AS (
    SELECT age, trim(age, ' ' || chr(9) || chr(10) || chr(13)) AS trimmed,
        list_transform(
            regexp_split_to_array(trimmed, '[^\pL\pN]+'),
            lambda piece: CASE WHEN regexp_full_match(piece, '[0-9]+([eE][0-9]+)?')
                AND isfinite(try_cast(piece AS DOUBLE)) THEN try_cast(piece AS DOUBLE) END
        ) AS bounds
    FROM age_labels
), coded AS (
    SELECT age, trimmed, bounds[1] AS age_lower, CASE WHEN bounds[1] = 90 THEN 90 ELSE bounds[2] END AS age_upper,
        CASE WHEN age_upper > 84 THEN 7 WHEN age_upper > 74 THEN 6 WHEN age_upper > 64 THEN 5
            WHEN age_upper > 44 THEN 4 WHEN age_upper > 14 THEN 3 WHEN age_upper > 1 THEN 2
            WHEN age_upper = 1 THEN 1 END AS band_code
    FROM pieces
)
SELECT age, age_lower, age_upper, band_code,
    ['<1', '1-14', '15-44', '45-64', '65-74', '75-84', '85<'][band_code] AS band,
    CASE trimmed WHEN 'Under 1 year' THEN '<1' WHEN '01-14' THEN '1-14' WHEN '85+' THEN '85<'
        ELSE trimmed END AS respelled
FROM coded
