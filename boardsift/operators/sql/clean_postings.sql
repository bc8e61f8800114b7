-- uses: drop_reposts
SELECT
    row_number() OVER (ORDER BY company, job_title, level, run_date, keyword, first_seen) AS row_no,
    run_date, keyword, job_id, date_logged, company, job_title, level, job_type, experience, degree,
    descriptions, industry1, industry2, link
FROM drop_reposts
WHERE coalesce(company, job_title, level, descriptions) IS NOT NULL
