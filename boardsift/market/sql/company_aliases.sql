WITH RECURSIVE usages AS (
    SELECT DISTINCT company, job_id, lower(trim(company, E' \t\n')) AS spelling
    FROM past_postings
    WHERE descriptions IS NOT NULL AND trim(company, E' \t\n') <> ''
), names AS (
    SELECT company, spelling, count(job_id) AS n_ids FROM usages GROUP BY ALL
), links AS (
    SELECT a.company, b.company AS other FROM names AS a JOIN names AS b USING (spelling)
    UNION
    SELECT a.company, b.company FROM usages AS a JOIN usages AS b USING (job_id)
), reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.company, links.other FROM reach JOIN links ON links.company = reach.other
)
SELECT
    own.company, own.n_ids, first(other ORDER BY related.n_ids DESC, other) AS main_name,
    count(DISTINCT other) AS n_names, count(DISTINCT job_id) AS employer_ids
FROM names AS own
JOIN reach ON reach.company = own.company
JOIN names AS related ON related.company = other
JOIN usages ON usages.company = other
GROUP BY ALL
