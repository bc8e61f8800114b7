-- uses: latest_postings
WITH texts AS (
    SELECT
        job_id,
        regexp_extract_all(lower(coalesce(job_title, '') || ' ' || descriptions), '[\p{L}\p{Nd}]+') AS words,
        len(words) AS size, count(*) OVER () AS n_postings, avg(len(words)) OVER () AS mean_size
    FROM latest_postings
), frequencies AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n
    FROM (
        SELECT *, count(*) AS f FROM (SELECT * EXCLUDE (words), unnest(words) AS word FROM texts) GROUP BY ALL
    )
), scores AS (
    SELECT keyword, job_id, sum(
        ln(1 + (n_postings - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean_size))
    ) AS score
    FROM (SELECT DISTINCT keyword, unnest(regexp_extract_all(lower(keyword), '[\p{L}\p{Nd}]+')) AS word FROM searches)
    JOIN frequencies USING (word)
    GROUP BY ALL
)
SELECT
    keyword, (row_number() OVER (PARTITION BY keyword ORDER BY round(score, 6) DESC, job_id))::INT AS match_no,
    job_id, score
FROM scores
QUALIFY match_no <= 20
