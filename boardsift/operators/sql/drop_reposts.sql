SELECT * FROM past_postings
QUALIFY 1 = row_number() OVER (
    PARTITION BY run_date, keyword, company, job_title, level, job_type, descriptions, industry1
    ORDER BY first_seen
)
