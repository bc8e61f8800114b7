-- uses: raw_postings
WITH survivors AS (
    SELECT * FROM raw_postings
    WHERE coalesce(company, job_title, level, descriptions) IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_date, keyword, company, job_title, level, job_type, descriptions, industry1
        ORDER BY first_seen, link
    )
)
SELECT
    run_date, keyword,
    row_number() OVER (PARTITION BY run_date, keyword ORDER BY company, job_title, level, first_seen, link) AS row_no,
    job_id, date_logged, company, job_title, level, job_type, experience, degree, descriptions,
    industry1, industry2, link
FROM survivors
