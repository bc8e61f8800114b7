-- uses: usable_pages
SELECT run_date, keyword, kind, url, capture_id, attempt, title FROM usable_pages
