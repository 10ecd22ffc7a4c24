-- Each text without the lines that are on over 1% of its source's pages, and on three or more.
WITH lines AS (
    SELECT doc_id, source, place, line, trim(line, E' \t\f\r' || chr(11)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')
    )
), sites AS (
    SELECT source, count(*) AS n_pages FROM documents GROUP BY source
), boilerplate AS (
    SELECT l.source, bare
    FROM lines l JOIN sites s ON l.source IS NOT DISTINCT FROM s.source
    WHERE bare != ''
    GROUP BY l.source, bare, n_pages
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / n_pages > 0.01
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(b.bare) AS n_dropped,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (b.bare IS NULL), '') AS text
    FROM lines l
    LEFT JOIN boilerplate b ON l.source IS NOT DISTINCT FROM b.source AND l.bare = b.bare
    GROUP BY doc_id
)
SELECT doc_id, source, coalesce(c.text, d.text) AS text,
    coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped
FROM documents d LEFT JOIN cleaned c USING (doc_id)
