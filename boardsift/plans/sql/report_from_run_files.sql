-- uses: uploaded_records
WITH survivors AS (
    SELECT * FROM uploaded_records
    WHERE is_current AND coalesce(company, job_title, level, descriptions) IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY upload_id, company, job_title, level, job_type, descriptions, industry1 ORDER BY idx
    )
)
SELECT
    folder, run_date, keyword,
    row_number() OVER (PARTITION BY upload_id ORDER BY company, job_title, level, idx) AS row_no,
    job_id, date_logged, company, job_title, level, job_type, experience, degree, descriptions,
    industry1, industry2, link
FROM survivors
