-- uses: extract_postings
SELECT run_date, keyword, link, degree, experience FROM extract_postings
