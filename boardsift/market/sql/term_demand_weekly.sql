-- uses: described_records
WITH weekly AS (
    SELECT
        date_trunc('week', run_date)::DATE AS week_start, term,
        count(DISTINCT job_id) FILTER (contains(descriptions, term)) AS n_postings,
        n_postings / count(DISTINCT job_id) AS share
    FROM described_records, watch_terms
    GROUP BY week_start, term
)
SELECT
    weekly.*, earlier.share AS previous_share,
    rank() OVER (PARTITION BY weekly.week_start ORDER BY weekly.n_postings DESC) AS demand_rank
FROM weekly
LEFT JOIN weekly AS earlier ON earlier.term = weekly.term AND earlier.week_start = weekly.week_start - 7
