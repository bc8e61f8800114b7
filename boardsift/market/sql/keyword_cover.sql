WITH RECURSIVE members AS (
    SELECT DISTINCT keyword, job_id FROM past_postings WHERE job_id IS NOT NULL
), uncovered AS (
    SELECT 1 AS step_no, keyword, job_id FROM members
    UNION ALL
    SELECT step_no + 1, keyword, job_id
    FROM (
        SELECT *, first_value(keyword) OVER (ORDER BY gain DESC, keyword) AS chosen
        FROM (SELECT *, count(*) OVER (PARTITION BY keyword) AS gain FROM uncovered)
    )
    QUALIFY NOT bool_or(keyword = chosen) OVER (PARTITION BY job_id)
), steps AS (
    SELECT step_no, keyword, count(*) AS n_added
    FROM uncovered
    GROUP BY step_no, keyword
    QUALIFY row_number() OVER (PARTITION BY step_no ORDER BY count(*) DESC, keyword) = 1
)
SELECT
    *, (sum(n_added) OVER (ORDER BY step_no))::BIGINT AS n_covered,
    n_covered / (SELECT count(DISTINCT job_id) FROM members) AS coverage
FROM steps
