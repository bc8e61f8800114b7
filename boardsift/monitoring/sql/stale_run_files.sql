-- uses: uploaded_records
WITH links AS (
    SELECT
        *, count(*) OVER document AS n_links,
        count(*) FILTER (contains(link, replace(lower(keyword), ' ', '-'))) OVER document AS n_own
    FROM (SELECT DISTINCT folder, run_date, keyword, link FROM uploaded_records WHERE is_current AND link IS NOT NULL)
    WINDOW document AS (PARTITION BY folder, run_date, keyword)
), shared AS (
    SELECT
        folder, run_date, stale.keyword, stale.n_links, stale.n_own, sound.keyword AS likely_keyword,
        count(sound.keyword) AS n_shared
    FROM (SELECT * FROM links WHERE n_own < n_links / 2) AS stale
    LEFT JOIN (SELECT * FROM links WHERE n_own >= n_links / 2) AS sound USING (folder, run_date, link)
    GROUP BY ALL
)
SELECT * FROM shared
QUALIFY row_number() OVER (PARTITION BY folder, run_date, keyword ORDER BY n_shared DESC, likely_keyword) = 1
