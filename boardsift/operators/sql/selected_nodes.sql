-- The descriptions and criteria that the board's own selectors, or the wide ones, pick.
-- uses: page_nodes
SELECT capture_id, place, classes, content, item, wide
FROM page_nodes
JOIN (VALUES
    ('description', false,
        'show-more-less-html__markup show-more-less-html__markup--clamp-after-5 relative overflow-hidden'),
    ('description', true, 'show-more-less-html__markup'),
    ('criterion', false, 'description__job-criteria-text description__job-criteria-text--criteria'),
    ('criterion', true, 'description__job-criteria-text')
) AS selectors(item, wide, wanted)
    ON CASE WHEN wide THEN list_contains(string_split(classes, ' '), wanted) ELSE classes = wanted END
WHERE item = 'description' OR tag = 'span'
