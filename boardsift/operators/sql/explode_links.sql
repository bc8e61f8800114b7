-- uses: search_anchors
SELECT run_date, keyword, href, first_seen FROM search_anchors WHERE usable
