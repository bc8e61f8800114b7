WITH parsed AS (
    SELECT
        *, split_part(object_key, '/job-run-', 1) AS folder,
        regexp_extract(
            object_key[length(folder) + 1:], '(?s)^/job-run-([0-9]{8})-(.+)\.json$', ['day', 'keyword']
        ) AS name,
        try_strptime(name['day'], '%Y%m%d')::DATE AS run_date,
        if(json_valid(body), body, '"unreadable"') AS document
    FROM run_files
), entries AS (
    SELECT
        upload_id, count(*) AS n_entries,
        count(DISTINCT try_cast(key AS BIGINT)) FILTER (type = 'OBJECT' AND key SIMILAR TO '[0-9]+') AS n_sound
    FROM parsed, json_each(document)
    GROUP BY ALL
)
SELECT
    upload_id, if(run_date IS NULL, NULL, folder) AS folder, run_date,
    if(run_date IS NULL, NULL, name['keyword']) AS keyword,
    CASE
        WHEN run_date IS NULL THEN 'bad_name'
        WHEN json_type(document) = 'NULL' THEN 'empty'
        WHEN json_type(document) <> 'OBJECT' OR n_entries <> n_sound THEN 'corrupt'
        WHEN n_entries IS NULL THEN 'empty'
        ELSE 'ok'
    END AS status,
    CASE status WHEN 'ok' THEN n_entries WHEN 'empty' THEN 0 END AS n_records,
    row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1 AS is_current
FROM parsed LEFT JOIN entries USING (upload_id)
