-- uses: extract_postings
SELECT run_date, keyword, link, level, job_type, industry1, industry2 FROM extract_postings
