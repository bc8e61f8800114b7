WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY keyword) AS size
    FROM (SELECT DISTINCT keyword, job_id FROM past_postings WHERE job_id IS NOT NULL)
)
SELECT
    a.keyword AS keyword_a, b.keyword AS keyword_b, a.size AS n_a, b.size AS n_b, count(*) AS n_both,
    count(*) / (a.size + b.size - count(*)) AS jaccard, count(*) / least(a.size, b.size) AS containment
FROM members AS a JOIN members AS b ON a.job_id = b.job_id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.size, b.size
