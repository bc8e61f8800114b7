-- uses: extract_postings
SELECT run_date, keyword, link, job_title FROM extract_postings
