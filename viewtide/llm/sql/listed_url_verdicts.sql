WITH listed(host, path, verdict) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
         ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
rests AS (
  SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest FROM pages),
parts AS (
  SELECT page_id, regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path,
         translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
  FROM rests)
SELECT page_id, p.host, p.path, l.host || l.path AS rule, l.verdict
FROM parts p LEFT JOIN listed l ON ends_with('.' || p.host, '.' || l.host) AND starts_with(p.path, l.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(l.host || l.path) DESC) = 1
