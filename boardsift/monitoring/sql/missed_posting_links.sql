-- uses: search_anchors
WITH seen AS (
    SELECT
        run_date, keyword, link, slug, regexp_extract(link, '-(\p{Nd}{8,})', 1) AS job_id,
        count(*) AS hits, bool_or(kept) AS is_kept
    FROM search_anchors
    WHERE usable AND len(regexp_extract_all(link, '-\p{Nd}{8,}')) = 1
    GROUP BY ALL
)
SELECT
    run_date, keyword, link, job_id,
    CASE
        WHEN contains(link, 'login') THEN 'login'
        WHEN contains(lower(link), slug) THEN 'case'
        ELSE 'other_search'
    END AS reason,
    hits,
    EXISTS (
        SELECT 1 FROM seen WHERE is_kept AND seen.run_date = missed.run_date AND seen.job_id = missed.job_id
    ) AS found_elsewhere
FROM seen AS missed
WHERE NOT is_kept
