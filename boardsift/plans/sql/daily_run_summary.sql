-- uses: raw_postings
WITH starts AS (
    SELECT started_at::DATE AS run_date, started_at, ended_at FROM run_log
    QUALIFY row_number() OVER (PARTITION BY started_at::DATE ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT
    run_date, coalesce(n, 0) AS jobs_retrieved,
    strftime(started_at, '%Y-%m-%d:%H%M') AS start_time, strftime(ended_at, '%Y-%m-%d:%H%M') AS end_time,
    'Completed run with total of ' || jobs_retrieved || ' jobs retrieved' || chr(10)
        || 'Start time: ' || start_time || chr(10) || 'End time: ' || end_time
        || chr(10) || chr(10) || 'ExampleJobs Summary' AS message
FROM (SELECT DISTINCT run_date FROM captures)
LEFT JOIN (SELECT run_date, count(*) AS n FROM raw_postings GROUP BY ALL) USING (run_date)
LEFT JOIN starts USING (run_date)
