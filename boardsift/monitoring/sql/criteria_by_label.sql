-- uses: selected_nodes, page_nodes, usable_pages, capture_fields
WITH labelled AS (
    SELECT span.capture_id, span.place, trim(span.content, E' \n') AS content, trim(heading.content, E' \n') AS label
    FROM (SELECT * FROM selected_nodes WHERE item = 'criterion' AND NOT wide) AS span
    ASOF LEFT JOIN (SELECT * FROM page_nodes WHERE tag = 'h3') AS heading
        ON span.capture_id = heading.capture_id AND span.place > heading.place
), named AS (
    SELECT capture_id, [
        arg_min(content, place) FILTER (label = 'Seniority level'),
        arg_min(content, place) FILTER (label = 'Employment type'),
        arg_min(content, place) FILTER (label = 'Job function'),
        arg_min(content, place) FILTER (label = 'Industries')
    ] AS found
    FROM labelled SEMI JOIN usable_pages USING (capture_id)
    GROUP BY capture_id
)
SELECT
    run_date, keyword, link, found[1] AS level, found[2] AS job_type, found[3] AS industry1, found[4] AS industry2,
    found IS DISTINCT FROM [page.level, page.job_type, page.industry1, page.industry2] AS is_shifted
FROM named JOIN capture_fields AS page USING (capture_id)
WHERE NOT wide
