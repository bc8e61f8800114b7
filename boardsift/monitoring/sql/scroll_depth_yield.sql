-- uses: usable_pages, search_anchors
WITH numbered AS (
    SELECT DISTINCT run_date, keyword, page_seq,
        dense_rank() OVER (PARTITION BY run_date, keyword ORDER BY page_seq) AS page_no
    FROM usable_pages WHERE kind = 'search'
), links AS (
    SELECT run_date, keyword, link, min(page_seq) AS page_seq FROM search_anchors WHERE usable AND kept GROUP BY ALL
), depths AS (
    SELECT keyword, page_no, count(DISTINCT run_date) AS n_runs, count(link) AS new_links
    FROM numbered LEFT JOIN links USING (run_date, keyword, page_seq)
    GROUP BY ALL
)
SELECT
    *,
    sum(new_links) OVER (PARTITION BY keyword ORDER BY page_no)
        / nullif(sum(new_links) OVER (PARTITION BY keyword), 0) AS cumulative_share
FROM depths
