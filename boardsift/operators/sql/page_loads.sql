-- Each capture once, with its status, its title and whether it is a valid wall.
-- uses: parse_pages
SELECT
    capture.*,
    CASE
        WHEN kind NOT IN ('search', 'detail') THEN 'bad_kind'
        WHEN attempt < 0 THEN 'bad_attempt'
        WHEN kind = 'search' AND coalesce(page_seq, -1) < 0 THEN 'bad_page_seq'
        WHEN html IS NULL THEN 'no_html'
        ELSE 'ok'
    END AS status,
    content AS title,
    status = 'ok'
        AND coalesce(content IN ('Sign Up | ExampleJobs', 'ExampleJobs: Log In or Sign Up'), false) AS blocked,
    status = 'ok' AND attempt <= 2 AND NOT blocked AS got_through
FROM (SELECT DISTINCT * FROM captures) AS capture
LEFT JOIN (SELECT * FROM parse_pages WHERE item = 'title') USING (capture_id)
