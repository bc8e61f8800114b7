-- uses: latest_postings
WITH found AS (
    SELECT job_id, level, regexp_extract_all(
        regexp_replace(coalesce(experience, ''), '[0-9]{3,}', '#', 'g'),
        '(?i)([0-9]+)(?:\+|(?:-| to )[0-9]+)? (?:year|yr)', 1
    )::INT[] AS years
    FROM latest_postings
)
SELECT
    job_id, level, len(years) AS n_mentions, list_min(years) AS min_years,
    median(list_min(years)::DOUBLE) OVER (PARTITION BY level) AS level_median
FROM found
