-- uses: online_spans
WITH spans AS (
    SELECT
        level, (last_date - first_date + 1)::INT AS span_days,
        last_date + 3 <= (SELECT max(run_date) FROM past_postings) AS closed
    FROM online_spans
    WHERE first_date > (SELECT min(run_date) FROM past_postings)
), steps AS (
    SELECT
        step.level, step.span_days, count(*) AS n_at_risk,
        count(*) FILTER (closed AND spans.span_days = step.span_days) AS n_closed
    FROM (SELECT DISTINCT level, span_days FROM spans WHERE closed) AS step
    JOIN spans ON spans.level IS NOT DISTINCT FROM step.level AND spans.span_days >= step.span_days
    GROUP BY ALL
)
SELECT *, product(1 - n_closed / n_at_risk) OVER (PARTITION BY level ORDER BY span_days) AS survival FROM steps
