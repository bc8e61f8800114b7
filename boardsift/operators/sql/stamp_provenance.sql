-- uses: usable_pages
SELECT run_date, keyword, url AS link, capture_id, run_date AS date_logged FROM usable_pages WHERE kind = 'detail'
