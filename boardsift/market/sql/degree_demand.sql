-- uses: latest_postings
SELECT
    industry1,
    CASE
        WHEN coalesce(degree, '') = '' THEN 'none'
        WHEN degree ILIKE '%diploma%' THEN 'diploma'
        WHEN degree ILIKE '%bachelor%' THEN 'bachelor'
        WHEN degree ILIKE '%master%' THEN 'master'
        WHEN degree ILIKE '%phd%' THEN 'phd'
        ELSE 'unnamed'
    END AS requirement,
    count(*) AS n_postings, count(*) / sum(count(*)) OVER (PARTITION BY industry1) AS share
FROM latest_postings
GROUP BY industry1, requirement
