-- uses: distinct_records
SELECT * FROM distinct_records WHERE coalesce(company, job_title, level, descriptions) IS NOT NULL
