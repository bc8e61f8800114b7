-- uses: drop_login_links
SELECT run_date, keyword, count(DISTINCT link) AS unique_links FROM drop_login_links GROUP BY ALL
