-- uses: raw_postings, search_links
SELECT
    'job-run-' || strftime(run_date, '%Y%m%d') || '-' || keyword || '.json' AS file_name, idx,
    raw_postings.* EXCLUDE (run_date, keyword, first_seen)
FROM raw_postings JOIN search_links USING (run_date, keyword, link)
