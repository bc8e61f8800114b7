-- uses: described_records
SELECT
    grouping(keyword, level, job_type, industry2)::INT AS total_mask, keyword, level, job_type, industry2,
    count(DISTINCT job_id) AS n_postings, count(DISTINCT company) AS n_companies
FROM described_records
GROUP BY CUBE (keyword, level, job_type, industry2)
HAVING count(*) > 0
