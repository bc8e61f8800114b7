-- The twelve fields of every detail capture, read with the board's own and with wide selectors.
-- uses: page_loads, parse_pages, selected_nodes, description_blocks
WITH criteria AS (
    SELECT capture_id, wide, list(trim(content, E' \n') ORDER BY place) AS criteria
    FROM selected_nodes WHERE item = 'criterion'
    GROUP BY ALL
), texts AS (
    SELECT
        capture_id, wide,
        string_agg(if(tag IN ('ul', 'ol'), '•', '') || line, '' ORDER BY place) AS descriptions,
        string_agg(if(contains(line, 'degree'), '•' || line, ''), '' ORDER BY place) AS degree,
        string_agg(if(contains(line, 'experience'), '•' || line, ''), '' ORDER BY place) AS experience
    FROM (SELECT *, trim(content, chr(10)) || chr(10) AS line FROM description_blocks)
    WHERE tag IS DISTINCT FROM 'br'
    GROUP BY ALL
), details AS (
    SELECT *, regexp_extract_all(url, '-(\p{Nd}{8,})', 1) AS ids, unnest([false, true]) AS wide
    FROM page_loads WHERE kind = 'detail'
)
SELECT
    capture_id, wide, run_date, keyword, if(len(ids) = 1, ids[1], NULL) AS job_id, run_date AS date_logged,
    string_split(title, ' hiring')[1] AS company, content AS job_title,
    criteria[1] AS level, criteria[2] AS job_type, criteria[3] AS industry1, criteria[4] AS industry2,
    descriptions, degree, experience, url AS link
FROM details
LEFT JOIN (SELECT * FROM parse_pages WHERE item = 'h1') USING (capture_id)
LEFT JOIN criteria USING (capture_id, wide)
LEFT JOIN texts USING (capture_id, wide)
