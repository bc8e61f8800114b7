-- uses: page_nodes, selected_nodes, description_blocks
WITH items AS (
    SELECT capture_id, tag AS item, place, NULL AS tag, content FROM page_nodes WHERE tag IN ('title', 'h1')
    UNION ALL
    SELECT capture_id, 'href', place, NULL, href FROM page_nodes WHERE href IS NOT NULL
    UNION ALL
    SELECT capture_id, item, place, NULL, content FROM selected_nodes WHERE item = 'criterion' AND NOT wide
    UNION ALL
    SELECT capture_id, 'block', place, tag, content FROM description_blocks WHERE NOT wide
)
SELECT
    capture_id, item, (row_number() OVER (PARTITION BY capture_id, item ORDER BY place) - 1)::INT AS pos,
    tag, content
FROM items
QUALIFY pos = 0 OR item NOT IN ('title', 'h1')
