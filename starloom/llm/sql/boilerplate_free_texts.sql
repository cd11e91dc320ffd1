WITH lines AS (
    SELECT doc_id, source, number, line, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split (line, number)
),
totals AS (SELECT source AS site, count(*) AS total FROM documents GROUP BY source),
boilerplate AS (
    SELECT site, bare AS repeated
    FROM lines JOIN totals ON source IS NOT DISTINCT FROM site
    WHERE bare <> ''
    GROUP BY site, bare, total
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / total > 0.01
),
cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (repeated IS NULL), '') AS kept,
        count(repeated) AS removed
    FROM lines LEFT JOIN boilerplate ON source IS NOT DISTINCT FROM site AND bare = repeated
    GROUP BY doc_id
)
SELECT doc_id, source, kept AS text, coalesce(removed, 0)::INTEGER AS removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
