WITH calendar AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date FROM past_postings
), missing AS (
    SELECT keyword, run_date, run_date - (row_number() OVER (PARTITION BY keyword ORDER BY run_date))::INT AS gap
    FROM (SELECT * FROM searches, calendar) ANTI JOIN past_postings USING (run_date, keyword)
)
SELECT keyword, min(run_date) AS gap_start, max(run_date) AS gap_end, count(*)::INT AS n_days
FROM missing
GROUP BY keyword, gap
