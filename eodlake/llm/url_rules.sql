-- Host, path, the longest fitting rule and its verdict for every url.
WITH rules(rule, verdict) AS (
    VALUES ('com/', 'allow'), ('example.com/en/', 'block'), ('www.example.com/en/', 'allow'),
           ('net/es/', 'block'), ('net/fr/', 'block')
), rest AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
    FROM pages
), parts AS (
    SELECT page_id,
           translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM rest
), fitting AS (
    SELECT page_id, arg_max(rule, length(rule)) AS rule, arg_max(verdict, length(rule)) AS verdict
    FROM parts JOIN rules
      ON ends_with('.' || host, '.' || split_part(rule, '/', 1))
     AND starts_with(path, substr(rule, instr(rule, '/')))
    GROUP BY page_id
)
SELECT page_id, host, path, fitting.rule, coalesce(fitting.verdict, 'allow') AS verdict
FROM parts LEFT JOIN fitting USING (page_id)
