-- uses: raw_postings, join_details, capture_fields
SELECT
    run_date, keyword, link,
    (stored.level IS DISTINCT FROM reread.level)::INT
        + (stored.job_type IS DISTINCT FROM reread.job_type)::INT
        + (stored.industry1 IS DISTINCT FROM reread.industry1)::INT
        + (stored.industry2 IS DISTINCT FROM reread.industry2)::INT
        + (stored.descriptions IS DISTINCT FROM reread.descriptions)::INT
        + (stored.degree IS DISTINCT FROM reread.degree)::INT
        + (stored.experience IS DISTINCT FROM reread.experience)::INT AS n_changed,
    reread.level, reread.job_type, reread.industry1, reread.industry2, reread.descriptions,
    reread.degree, reread.experience
FROM raw_postings AS stored
JOIN join_details USING (run_date, keyword, link)
JOIN capture_fields AS reread USING (run_date, keyword, link, capture_id)
WHERE wide AND n_changed > 0
