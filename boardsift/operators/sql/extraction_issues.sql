-- uses: raw_postings, search_links, join_details, selected_nodes
WITH checked AS (
    SELECT run_date, keyword, link, idx, unnest([
        if(job_id IS NULL, 'job_id', NULL),
        if(company IS NULL, 'company', NULL),
        if(job_title IS NULL, 'job_title', NULL),
        if(item IS NULL, 'description', NULL)
    ]) AS issue
    FROM raw_postings
    JOIN search_links USING (run_date, keyword, link)
    JOIN join_details USING (run_date, keyword, link)
    LEFT JOIN (
        SELECT DISTINCT capture_id, item FROM selected_nodes WHERE item = 'description' AND NOT wide
    ) USING (capture_id)
)
SELECT run_date, keyword, link, issue, idx FROM checked WHERE issue IS NOT NULL
