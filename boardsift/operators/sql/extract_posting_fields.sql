-- uses: extract_postings
SELECT run_date, keyword, link, job_id, date_logged, company, job_title, level, job_type, industry1, industry2
FROM extract_postings
