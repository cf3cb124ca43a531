SELECT r.dataset, r.year, r.source_id, r.sheet, r.publisher_id, l.* EXCLUDE (dataset, year),
    l.year IS NOT NULL AS has_layout
FROM (SELECT *, unnest(['region', 'age', 'age_gender']) AS dataset FROM releases) r
LEFT JOIN layouts l ON l.dataset = r.dataset AND l.year = r.year
