-- uses: distinct_records
WITH daily AS (
    SELECT run_date, field, count(*) AS n_records, count(*) FILTER (content <> '') AS n_filled
    FROM distinct_records UNPIVOT INCLUDE NULLS (content FOR field IN (
        job_id, company, job_title, level, job_type, industry1, industry2, descriptions, degree, experience
    ))
    GROUP BY ALL
)
SELECT
    today.*, today.n_filled / today.n_records AS fill_rate,
    sum(earlier.n_filled) / sum(earlier.n_records) AS baseline,
    coalesce(5 * today.n_filled * sum(earlier.n_records) < 4 * sum(earlier.n_filled) * today.n_records, false) AS alert
FROM daily AS today
LEFT JOIN daily AS earlier ON earlier.field = today.field AND today.run_date - earlier.run_date BETWEEN 1 AND 7
GROUP BY today.run_date, today.field, today.n_records, today.n_filled
