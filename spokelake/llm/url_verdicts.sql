WITH rules (host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        list_sort(list_filter(
            string_split(regexp_extract(coalesce(url, ''), '://[^?#]*(?:\?([^#]*))?', 1), '&'),
            lambda x: x != '' AND NOT regexp_matches(x, '^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)')
        )) AS parameters,
        coalesce(regexp_matches(html, '(?i)<title>[^<]*[!#$%*]{3}'), false) AS is_spam,
        row_number() OVER () AS page
    FROM pages
), listed AS (
    SELECT *, host != '' AND bool_or(is_spam) OVER (
        PARTITION BY regexp_replace(regexp_replace(host, '^www\.', ''), '\.?(:80|:443)?$', ''),
            if(path = '', '/', path), parameters) AS is_listed
    FROM parts
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule,
    coalesce(verdict, if(is_listed, 'block', 'allow')) AS verdict
FROM listed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(r.host || r.path) DESC) = 1
