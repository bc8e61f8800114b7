-- uses: distinct_records
WITH settings AS (
    SELECT *, remove_nulls AND coalesce(company, job_title, level, descriptions) IS NULL AS dropped
    FROM distinct_records, (VALUES (true), (false)) AS a(remove_nulls), (VALUES (true), (false)) AS b(remove_duplicates)
), counted AS (
    SELECT
        run_date, keyword, remove_nulls, remove_duplicates, count(*) AS n_raw, count(*) FILTER (dropped) AS n_empty,
        count(DISTINCT (company, job_title, level, job_type, descriptions, industry1)) FILTER (NOT dropped) AS n_ads
    FROM settings
    GROUP BY ALL
)
SELECT
    * EXCLUDE (n_ads), if(remove_duplicates, n_raw - n_empty - n_ads, 0) AS n_reposts,
    n_raw - n_empty - n_reposts AS n_left
FROM counted
