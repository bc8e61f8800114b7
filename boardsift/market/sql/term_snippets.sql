-- uses: latest_postings
WITH lines AS (
    SELECT job_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT job_id, string_split(descriptions, chr(10)) AS lines FROM latest_postings)
)
SELECT
    job_id, term, topic, count(*) AS n_lines,
    string_agg(if(starts_with(line, '•'), '', '•') || line || chr(10), '' ORDER BY line_no) AS snippet
FROM lines JOIN watch_terms ON contains(line, term)
GROUP BY ALL
