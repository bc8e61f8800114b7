-- uses: drop_login_links
SELECT run_date, keyword, link, count(*) AS hits, min(first_seen) AS first_seen
FROM drop_login_links
GROUP BY run_date, keyword, link
