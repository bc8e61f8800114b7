-- uses: distinct_records
SELECT
    run_date, keyword, job_id, date_logged, company, job_title, level, job_type, experience, degree,
    descriptions, industry1, industry2, link
FROM distinct_records
