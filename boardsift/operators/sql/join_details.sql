-- uses: count_links, usable_pages
SELECT run_date, keyword, link, hits, first_seen, capture_id, attempt
FROM count_links
JOIN (SELECT *, url AS link FROM usable_pages WHERE kind = 'detail') USING (run_date, keyword, link)
