"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

from fillcurve.llm.queries import URL_RULES

URL_VERDICTS_SQL = f"""WITH rules(rule_host, rule_path, rule_verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule,
       coalesce(rule_verdict, CASE WHEN host = '' THEN 'block' ELSE 'allow' END) AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
