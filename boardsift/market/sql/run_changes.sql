WITH runs AS (
    SELECT run_date, keyword, list_distinct(list(job_id)) AS ids FROM past_postings GROUP BY ALL
), compared AS (
    SELECT
        *, lag(run_date) OVER history AS previous_date, coalesce(lag(ids) OVER history, []) AS previous_ids,
        coalesce(flatten(list(ids) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS known_ids
    FROM runs
    WINDOW history AS (PARTITION BY keyword ORDER BY run_date)
)
SELECT
    run_date, keyword, previous_date,
    len([id FOR id IN ids IF NOT list_contains(known_ids, id)]) AS n_new,
    len([id FOR id IN ids IF list_contains(known_ids, id) AND NOT list_contains(previous_ids, id)]) AS n_back,
    len(list_intersect(ids, previous_ids)) AS n_kept,
    len([id FOR id IN previous_ids IF NOT list_contains(ids, id)]) AS n_gone
FROM compared
