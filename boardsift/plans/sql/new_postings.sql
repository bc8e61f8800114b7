-- uses: raw_postings, uploaded_records
WITH seen AS (
    SELECT job_id, run_date FROM raw_postings
    UNION SELECT job_id, run_date FROM past_postings
    UNION SELECT job_id, run_date FROM uploaded_records WHERE is_current
)
SELECT
    run_date, keyword, link,
    row_number() OVER (PARTITION BY run_date, keyword ORDER BY length(job_id) DESC, job_id DESC, link) AS list_no,
    job_id, company, job_title
FROM raw_postings AS posting
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.job_id = posting.job_id AND seen.run_date < posting.run_date)
