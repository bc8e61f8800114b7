-- uses: latest_postings
WITH texts AS (
    SELECT job_id, company, regexp_extract_all(lower(job_title), '[\p{L}\p{Nd}+#]+') AS words FROM latest_postings
    UNION ALL
    SELECT NULL, NULL, regexp_extract_all(lower(keyword), '[\p{L}\p{Nd}+#]+') FROM searches
), phrases AS (
    SELECT phrase, count(DISTINCT company) AS n_companies, count(DISTINCT job_id) AS n_postings
    FROM (SELECT *, unnest([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS phrase FROM texts)
    GROUP BY phrase
    HAVING count(*) = count(job_id)
)
SELECT (row_number() OVER (ORDER BY n_companies DESC, n_postings DESC, phrase))::INT AS phrase_no, *
FROM phrases
QUALIFY phrase_no <= 50
