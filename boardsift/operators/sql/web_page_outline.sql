-- Assumes closed titles and headings, quoted hrefs and the commonest entities.
WITH visible AS (
    SELECT page_id, url, regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>|<style.*?</style>', '', 'g') AS html
    FROM pages
), parts AS (
    SELECT page_id, url, list_transform(
        [
            regexp_extract_all(html, '(?is)<title[^>]*>(.*?)(?:</title>|$)', 1),
            regexp_extract_all(html, '(?is)<h1[^>]*>(.*?)(?:</h1>|$)', 1),
            coalesce(regexp_extract_all(html, '(?i)<a\s[^>]*href="([^"]*)"[^>]*>', 1), [])
        ],
        lambda texts: list_transform(
            texts,
            lambda raw: regexp_replace(raw, '<[^>]*>', '', 'g')
                .replace('&quot;', '"').regexp_replace('&amp;?', '&', 'g')
        )
    ) AS found
    FROM visible
), linked AS (
    SELECT
        *,
        [split_part(href, '?', 1) FOR href IN found[3] IF NOT contains(split_part(href, '?', 1), 'login')] AS links
    FROM parts
)
SELECT
    page_id, string_split(url, '?')[1] AS link, found[1][1] AS title, found[2][1] AS heading,
    len(found[3]) AS n_anchors, len(list_distinct(links)) AS unique_links, links[1] AS first_link
FROM linked
