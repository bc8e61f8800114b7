-- uses: usable_pages, capture_fields
WITH compared AS (
    SELECT
        run_date, keyword, html,
        [company, job_title, level, job_type, industry1, industry2, descriptions] AS content,
        lag(content) OVER (PARTITION BY url ORDER BY run_date, keyword) AS earlier
    FROM usable_pages JOIN capture_fields USING (run_date, keyword, capture_id)
    WHERE NOT wide
)
SELECT
    run_date, keyword, count(*) AS n_pages, count(*) FILTER (earlier IS NULL) AS n_first,
    count(*) FILTER (content IS NOT DISTINCT FROM earlier) AS n_unchanged,
    n_pages - n_first - n_unchanged AS n_changed,
    sum(if(content IS NOT DISTINCT FROM earlier, strlen(html), 0))::BIGINT AS unchanged_bytes
FROM compared
GROUP BY run_date, keyword
