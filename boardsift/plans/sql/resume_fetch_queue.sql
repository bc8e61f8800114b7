-- uses: search_links, page_loads
WITH tries AS (
    SELECT run_date, keyword, url AS link, list(DISTINCT attempt) AS tried, bool_or(NOT blocked) AS succeeded
    FROM page_loads WHERE kind = 'detail' AND status = 'ok' AND attempt <= 2
    GROUP BY ALL
)
SELECT
    run_date, keyword, link, coalesce(len(tried), 0)::INT AS attempts_used,
    coalesce(list_min([n FOR n IN [0, 1, 2] IF NOT list_contains(tried, n)]), 0) AS next_attempt,
    row_number() OVER (PARTITION BY run_date, keyword ORDER BY idx) AS queue_no
FROM search_links JOIN searches USING (keyword) LEFT JOIN tries USING (run_date, keyword, link)
WHERE tried IS NULL OR (NOT succeeded AND len(tried) < 3)
