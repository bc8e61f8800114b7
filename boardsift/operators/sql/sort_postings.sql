-- uses: distinct_records
SELECT *, row_number() OVER (ORDER BY company, job_title, level, run_date, keyword, first_seen) AS row_no
FROM distinct_records
