-- uses: search_anchors
SELECT run_date, keyword, href, first_seen, link FROM search_anchors WHERE usable AND kept
