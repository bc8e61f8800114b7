-- uses: page_loads
WITH loads AS (
    SELECT *, date_trunc('minute', captured_at) AS clock FROM page_loads WHERE status = 'ok'
), stormy AS (
    SELECT clock, clock - to_minutes(row_number() OVER (ORDER BY clock)) AS storm
    FROM loads
    GROUP BY clock
    HAVING count(*) >= 3 AND 2 * count(*) FILTER (blocked) >= count(*)
)
SELECT
    min(clock) AS storm_start, max(clock) + INTERVAL 1 MINUTE AS storm_end, count(*) AS n_loads,
    count(*) FILTER (blocked) AS n_walls, count(DISTINCT keyword) FILTER (blocked) AS n_keywords
FROM loads JOIN stormy USING (clock)
GROUP BY storm
