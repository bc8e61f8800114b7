-- Every anchor on a search page that got through, with the verdict of each link filter.
-- uses: page_loads, usable_pages, parse_pages
SELECT
    run_date, keyword, capture_id, captured_at, page_seq, content AS href,
    page_seq::BIGINT * 4294967296 + pos AS first_seen,
    split_part(content, '?', 1) AS link,
    replace(lower(keyword), ' ', '-') AS slug,
    contains(content, slug) AS matching,
    matching AND NOT contains(link, 'login') AS kept,
    capture_id IN (SELECT capture_id FROM usable_pages) AS usable
FROM page_loads JOIN parse_pages USING (capture_id)
WHERE kind = 'search' AND got_through AND item = 'href'
