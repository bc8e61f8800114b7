-- uses: distinct_records
SELECT
    keyword, term, count(*) AS n_records, count(*) FILTER (snippet <> '') AS n_found,
    count(*) FILTER (coalesce(snippet, '') = '' AND contains(lower(descriptions), term)) AS n_missed,
    n_missed / nullif(n_found + n_missed, 0) AS missed_share
FROM distinct_records UNPIVOT INCLUDE NULLS (snippet FOR term IN (experience, degree))
WHERE descriptions IS NOT NULL
GROUP BY keyword, term
