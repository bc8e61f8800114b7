-- uses: usable_pages, capture_fields
SELECT run_date, keyword, link, title, company
FROM usable_pages JOIN capture_fields USING (run_date, keyword, capture_id)
WHERE NOT wide
