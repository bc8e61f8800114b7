-- uses: extract_postings
SELECT run_date, keyword, link, job_id FROM extract_postings
