WITH companies AS (
    SELECT
        date_trunc('week', run_date)::DATE AS week_start, keyword, company,
        count(DISTINCT [job_title, level, job_type, descriptions, industry1]) AS n_ads,
        count(DISTINCT job_id) AS n_ids
    FROM past_postings
    WHERE company IS NOT NULL AND descriptions IS NOT NULL
    GROUP BY ALL
)
SELECT
    week_start, keyword, (row_number() OVER (market ORDER BY n_ads DESC, company))::INT AS company_no,
    company, n_ads, n_ids, n_ads / sum(n_ads) OVER market AS share
FROM companies
WINDOW market AS (PARTITION BY week_start, keyword)
QUALIFY company_no <= 10
