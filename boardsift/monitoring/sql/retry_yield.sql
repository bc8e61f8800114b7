-- uses: page_loads
WITH addresses AS (
    SELECT
        run_date, kind, count(*) AS n_loads,
        coalesce(
            'attempt_' || min(attempt) FILTER (NOT blocked),
            if(count(DISTINCT attempt) = 3, 'blocked', 'unfinished')
        ) AS outcome
    FROM page_loads WHERE status = 'ok' AND attempt <= 2
    GROUP BY run_date, keyword, kind, url
)
SELECT
    run_date, kind, outcome, count(*) AS n_addresses, sum(n_loads)::BIGINT AS n_loads,
    count(*) / sum(count(*)) OVER (PARTITION BY run_date, kind) AS share
FROM addresses
GROUP BY run_date, kind, outcome
