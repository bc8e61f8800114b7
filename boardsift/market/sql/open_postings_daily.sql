-- uses: online_spans
WITH calendar AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS on_date FROM past_postings
)
SELECT
    on_date, industry, count(*) FILTER (on_date = first_date) AS n_opened,
    count(*) FILTER (on_date = last_date) AS n_last_seen,
    count(*) FILTER (on_date BETWEEN first_date AND last_date) AS n_online
FROM calendar, online_spans
GROUP BY ALL
