WITH calendar AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS day_no FROM past_postings GROUP BY run_date
), days AS (
    SELECT *, day_no - lag(day_no) OVER (PARTITION BY job_id ORDER BY day_no) - 1 AS absence
    FROM past_postings JOIN calendar USING (run_date)
    WHERE job_id IS NOT NULL
)
SELECT
    job_id, min(run_date) AS first_date, max(run_date) AS last_date, (last_date - first_date + 1)::INT AS span_days,
    count(DISTINCT run_date) AS days_seen, count(DISTINCT keyword) AS n_keywords,
    1 + count(*) FILTER (absence > 0) AS n_spells, greatest(max(absence), 0) AS longest_absence,
    max(run_date) = (SELECT max(run_date) FROM calendar) AS is_open
FROM days
GROUP BY job_id
