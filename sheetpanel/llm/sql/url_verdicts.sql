WITH urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, translate(
        regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS host
    FROM pages
), site_rules(verdict, site, folder) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
), unwanted(words) AS (
    VALUES (['casino', 'bets', 'betting', 'poker', 'pills', 'viagra', 'adult', 'porn', 'xxx',
        'spam', 'ads', 'adserver'])
)
SELECT page_id, host, path, site || folder AS rule,
    coalesce(verdict, if(list_has_any(regexp_extract_all(host, '[a-z0-9]+'), words), 'block', 'allow')) AS verdict
FROM urls CROSS JOIN unwanted
LEFT JOIN site_rules ON ends_with('.' || host, '.' || site) AND starts_with(path, folder)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || folder) DESC) = 1
