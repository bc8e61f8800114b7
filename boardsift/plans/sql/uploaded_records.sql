-- The entries of every sound upload, current or not.
-- uses: audit_run_files
WITH sound AS MATERIALIZED (SELECT * FROM audit_run_files JOIN run_files USING (upload_id) WHERE status = 'ok')
SELECT
    upload_id, is_current, folder, run_date, keyword, key::BIGINT AS idx, value ->> 'job_id' AS job_id,
    try_cast(regexp_extract(value ->> 'date_logged', '^\d{4}-\d\d-\d\d$') AS DATE) AS date_logged,
    value ->> 'company' AS company, value ->> 'job_title' AS job_title, value ->> 'level' AS level,
    value ->> 'job_type' AS job_type, value ->> 'industry1' AS industry1, value ->> 'industry2' AS industry2,
    value ->> 'descriptions' AS descriptions, value ->> 'degree' AS degree,
    value ->> 'experience' AS experience, value ->> 'link' AS link
FROM sound, json_each(body)
