-- uses: capture_fields, usable_pages
SELECT * EXCLUDE (capture_id, wide)
FROM capture_fields
WHERE NOT wide AND capture_id IN (SELECT capture_id FROM usable_pages)
