-- uses: page_loads
SELECT * FROM page_loads
WHERE got_through
QUALIFY row_number() OVER (PARTITION BY run_date, keyword, kind, url ORDER BY attempt, capture_id DESC) = 1
