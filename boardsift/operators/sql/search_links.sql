-- uses: count_links
SELECT *, row_number() OVER (PARTITION BY run_date, keyword ORDER BY first_seen, link) - 1 AS idx
FROM count_links
