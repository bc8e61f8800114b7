-- uses: extract_postings
SELECT run_date, keyword, link, descriptions, degree, experience FROM extract_postings
