-- uses: drop_empty
WITH earliest AS (
    SELECT * FROM drop_empty
    QUALIFY 1 = row_number() OVER (
        PARTITION BY company, job_title, level, job_type, descriptions, industry1
        ORDER BY run_date, keyword, first_seen
    )
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY company, job_title, level, run_date, keyword, first_seen) - 1 AS place
    FROM earliest
)
SELECT
    place // 500 + 1 AS sheet_no, place % 500 + 1 AS row_no, nullif(job_id, '') AS job_id, date_logged,
    nullif(company, '') AS company, nullif(job_title, '') AS job_title, nullif(level, '') AS level,
    nullif(job_type, '') AS job_type, nullif(experience, '') AS experience, nullif(degree, '') AS degree,
    nullif(descriptions, '') AS descriptions, nullif(industry1, '') AS industry1,
    nullif(industry2, '') AS industry2, nullif(link, '') AS link
FROM numbered
