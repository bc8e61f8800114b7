-- Each capture's elements, texts and comments, with their parent and all text inside them.
-- uses: page_tokens
WITH RECURSIVE walk AS (
    SELECT DISTINCT capture_id, 1::BIGINT AS place, []::BIGINT[] AS ancestors, []::VARCHAR[] AS names
    FROM page_tokens
    UNION ALL
    SELECT
        capture_id, place + 1,
        CASE role
            WHEN 'start' THEN list_prepend(place, ancestors)
            WHEN 'end' THEN ancestors[coalesce(list_position(names, tag), 0) + 1:]
            ELSE ancestors
        END,
        CASE role
            WHEN 'start' THEN list_prepend(tag, names)
            WHEN 'end' THEN names[coalesce(list_position(names, tag), 0) + 1:]
            ELSE names
        END
    FROM walk JOIN page_tokens USING (capture_id, place)
), nodes AS (
    SELECT * FROM walk JOIN page_tokens USING (capture_id, place) WHERE role <> 'end'
), texts AS (
    SELECT capture_id, holder AS place, string_agg(token, '' ORDER BY text_place) AS content
    FROM (
        SELECT capture_id, place AS text_place, token, unnest(list_prepend(place, ancestors)) AS holder
        FROM nodes WHERE role = 'text'
    )
    GROUP BY ALL
)
SELECT
    capture_id, place, tag, ancestors[1] AS parent, coalesce(content, '') AS content,
    trim(regexp_replace(regexp_extract(token, '^<\w[^>]*\sclass="([^"]*)"', 1), '\s+', ' ', 'g')) AS classes,
    CASE WHEN tag = 'a' AND regexp_matches(token, '\shref=')
        THEN trim(regexp_extract(token, '\shref=("[^"]*"|[^\s>]*)', 1), '"')
    END AS href
FROM nodes LEFT JOIN texts USING (capture_id, place)
