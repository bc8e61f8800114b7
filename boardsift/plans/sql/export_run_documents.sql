-- uses: distinct_records
SELECT
    'job-run-' || strftime(run_date, '%Y%m%d') || '-' || keyword || '.json' AS file_name,
    row_number() OVER (PARTITION BY run_date, keyword ORDER BY first_seen) - 1 AS idx,
    concat_ws(
        ',', if(job_id IS NULL, NULL, 'job_id'), 'date_logged', if(company IS NULL, NULL, 'company'),
        if(job_title IS NULL, NULL, 'job_title'), if(level IS NULL, NULL, 'level'),
        if(job_type IS NULL, NULL, 'job_type'), if(industry1 IS NULL, NULL, 'industry1'),
        if(industry2 IS NULL, NULL, 'industry2'), if(descriptions IS NULL, NULL, 'descriptions'),
        if(degree IS NULL, NULL, 'degree'), if(experience IS NULL, NULL, 'experience'), 'link'
    ) AS field_names,
    * EXCLUDE (run_date, keyword, first_seen)
FROM distinct_records
