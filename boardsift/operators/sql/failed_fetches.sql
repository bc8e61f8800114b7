-- uses: count_links, page_loads
WITH requested AS (
    SELECT run_date, keyword, 'search' AS kind, '' AS link
    FROM searches, (SELECT DISTINCT run_date FROM captures)
    UNION ALL
    SELECT run_date, keyword, 'detail', link FROM count_links JOIN searches USING (keyword)
), counted AS (
    SELECT run_date, keyword, kind, link, count(capture_id) AS n_loads, count(*) FILTER (blocked) AS n_walls
    FROM requested
    LEFT JOIN (SELECT *, if(kind = 'search', '', url) AS link FROM page_loads) USING (run_date, keyword, kind, link)
    GROUP BY ALL
    HAVING count(*) FILTER (got_through) = 0
)
SELECT
    run_date, keyword, kind, link,
    CASE WHEN n_loads = 0 THEN 'never_loaded' WHEN n_walls > 0 THEN 'blocked' ELSE 'unusable' END AS reason,
    n_loads, n_walls
FROM counted
