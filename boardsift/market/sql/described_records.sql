SELECT *, [company, job_title, level, job_type, descriptions, industry1] AS advertisement
FROM past_postings
WHERE job_id IS NOT NULL AND descriptions IS NOT NULL
