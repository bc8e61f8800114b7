-- uses: page_loads
SELECT capture_id, title, blocked FROM page_loads WHERE status = 'ok'
