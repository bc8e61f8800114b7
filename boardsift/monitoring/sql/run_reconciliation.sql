-- uses: page_loads, count_links, extract_postings, raw_postings, report_from_captures
WITH counted AS (
    SELECT run_date, keyword, 'load' AS thing FROM page_loads
    UNION ALL SELECT run_date, keyword, 'invalid' FROM page_loads WHERE status <> 'ok'
    UNION ALL SELECT run_date, keyword, 'wall' FROM page_loads WHERE blocked
    UNION ALL SELECT run_date, keyword, 'link' FROM count_links
    UNION ALL SELECT run_date, keyword, 'failed'
        FROM count_links ANTI JOIN extract_postings USING (run_date, keyword, link)
    UNION ALL SELECT run_date, keyword, 'unlinked'
        FROM extract_postings ANTI JOIN count_links USING (run_date, keyword, link)
    UNION ALL SELECT run_date, keyword, if(coalesce(company, job_title, level, descriptions) IS NULL, 'empty', 'filled')
        FROM raw_postings
    UNION ALL SELECT run_date, keyword, 'reported' FROM report_from_captures
)
SELECT
    run_date, keyword,
    count(*) FILTER (thing = 'load') AS n_loads,
    count(*) FILTER (thing = 'invalid') AS n_invalid,
    count(*) FILTER (thing = 'wall') AS n_walls,
    count(*) FILTER (thing = 'link') AS n_links,
    count(*) FILTER (thing = 'failed') AS n_failed,
    count(*) FILTER (thing = 'unlinked') AS n_unlinked,
    count(*) FILTER (thing IN ('empty', 'filled')) AS n_records,
    count(*) FILTER (thing = 'empty') AS n_empty,
    count(*) FILTER (thing = 'filled') - count(*) FILTER (thing = 'reported') AS n_reposts,
    count(*) FILTER (thing = 'reported') AS n_reported
FROM counted JOIN searches USING (keyword)
GROUP BY ALL
