-- The direct children of each capture's first description.
-- uses: page_nodes, selected_nodes
SELECT capture_id, wide, place, tag, content
FROM page_nodes
JOIN (
    SELECT capture_id, wide, min(place) AS parent FROM selected_nodes WHERE item = 'description' GROUP BY ALL
) USING (capture_id, parent)
