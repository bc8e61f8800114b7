-- uses: usable_pages, selected_nodes
WITH details AS (
    SELECT *, count(*) OVER (PARTITION BY run_date) AS total FROM usable_pages WHERE kind = 'detail'
)
SELECT
    run_date, item, classes AS class_list, count(DISTINCT capture_id) AS n_pages, n_pages / total AS share,
    bool_or(NOT wide) AS is_known
FROM details JOIN selected_nodes USING (capture_id)
GROUP BY run_date, item, classes, total
