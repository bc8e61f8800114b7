-- uses: extract_postings
SELECT run_date, keyword, link, descriptions FROM extract_postings
