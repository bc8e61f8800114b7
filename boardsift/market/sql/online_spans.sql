SELECT
    job_id, min(run_date) AS first_date, max(run_date) AS last_date,
    last(level ORDER BY run_date, keyword, first_seen) FILTER (level IS NOT NULL) AS level,
    last(industry2 ORDER BY run_date, keyword, first_seen) FILTER (industry2 IS NOT NULL) AS industry
FROM past_postings
WHERE job_id IS NOT NULL
GROUP BY job_id
