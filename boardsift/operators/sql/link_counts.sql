-- uses: usable_pages, search_anchors
SELECT
    run_date, keyword, count(DISTINCT capture_id) AS n_pages, count(href) AS n_anchors,
    count(*) FILTER (matching) AS n_matching, count(*) FILTER (kept) AS n_kept,
    count(DISTINCT link) FILTER (kept) AS unique_links
FROM usable_pages LEFT JOIN search_anchors USING (run_date, keyword, capture_id)
WHERE kind = 'search'
GROUP BY ALL
