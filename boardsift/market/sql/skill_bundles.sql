-- uses: latest_postings
WITH RECURSIVE total AS (
    SELECT count(*) AS n_all FROM latest_postings
), skills AS (
    SELECT job_id, term, count(*) OVER (PARTITION BY term) / (SELECT n_all FROM total) AS alone
    FROM latest_postings JOIN watch_terms ON contains(descriptions, term) AND topic IN ('skill', 'tool')
), subsets AS (
    SELECT job_id, term AS bundle, term AS last_term, 1 AS n_terms, alone AS by_chance FROM skills
    UNION ALL
    SELECT job_id, bundle || ' | ' || term, term, n_terms + 1, by_chance * alone
    FROM subsets JOIN skills USING (job_id)
    WHERE term > last_term
)
SELECT bundle, n_terms, count(*) AS n_postings, count(*) / n_all AS support, count(*) / n_all / min(by_chance) AS lift
FROM subsets, total
WHERE n_terms > 1
GROUP BY bundle, n_terms, n_all
HAVING count(*) >= 2 AND 200 * count(*) >= n_all
