-- uses: count_links, extract_postings
SELECT run_date, keyword, first_seen, extract_postings.* EXCLUDE (run_date, keyword)
FROM count_links JOIN extract_postings USING (run_date, keyword, link)
WHERE keyword IN (SELECT keyword FROM searches)
