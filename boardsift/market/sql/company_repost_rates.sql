-- uses: described_records
WITH placements AS (
    SELECT company, advertisement, job_id, min(run_date) AS placed_on
    FROM described_records WHERE company IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, placed_on - lag(placed_on) OVER (PARTITION BY advertisement ORDER BY placed_on, job_id) AS gap
    FROM placements
)
SELECT
    company, count(DISTINCT advertisement) AS n_ads, count(gap) AS n_reposts,
    count(gap) / count(*) AS repost_rate, median(gap::DOUBLE) AS median_gap_days
FROM gaps
GROUP BY company
