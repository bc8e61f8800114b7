-- Each capture's tags and texts in order. Only the commonest entities are decoded.
WITH split AS (
    SELECT DISTINCT capture_id, regexp_extract_all(
        html,
        '(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script>|$)|<style\b.*?(?:</style>|$)'
        || '|<[a-z/!?][^>]*>?|[^<]+|<'
    ) AS tokens
    FROM captures
), named AS (
    SELECT *, nullif(lower(regexp_extract(token, '^</?([a-zA-Z][^\s/>]*)', 1)), '') AS tag
    FROM (SELECT capture_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM split)
)
SELECT
    capture_id, place, tag,
    CASE
        WHEN token LIKE '</%' THEN 'end'
        WHEN token LIKE '<!%' OR tag IN (
            'script', 'style', 'area', 'base', 'br', 'col', 'embed', 'hr', 'img', 'input', 'link',
            'meta', 'param', 'source', 'track', 'wbr'
        ) THEN 'leaf'
        WHEN tag IS NOT NULL THEN 'start'
        ELSE 'text'
    END AS role,
    token.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;', '''')
        .replace('&rsquo;', '’').replace('&nbsp;', chr(160)).replace('&copy;', '©')
        .replace('&amp;', '&') AS token
FROM named
