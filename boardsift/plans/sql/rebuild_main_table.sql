-- uses: distinct_records, uploaded_records, raw_postings
WITH pooled AS (
    SELECT *, sheet_date AS run_date, 'sheet' AS origin, 1 AS generation FROM sheet_rows
    UNION ALL BY NAME SELECT *, 'past' AS origin, 2 AS generation FROM distinct_records
    UNION ALL BY NAME SELECT *, 'file' AS origin, 3 AS generation FROM uploaded_records WHERE is_current
    UNION ALL BY NAME SELECT *, 'capture' AS origin, 4 AS generation FROM raw_postings
)
SELECT
    origin, min(run_date) OVER ad AS first_date, max(run_date) OVER ad AS last_date, count(*) OVER ad AS sightings,
    job_id, date_logged, company, job_title, level, job_type, experience, degree, descriptions,
    industry1, industry2, link
FROM pooled
WHERE coalesce(company, job_title, level, descriptions) IS NOT NULL
WINDOW ad AS (PARTITION BY company, job_title, level, job_type, descriptions, industry1)
QUALIFY 1 = row_number() OVER (
    ad ORDER BY run_date, generation, sheet_id, row_no, folder, keyword, idx, first_seen, link
)
