WITH raw AS (
    SELECT page_id,
           regexp_extract(page_xml, '<title>([^<]*)</title>', 1) AS t,
           CAST(regexp_extract(page_xml, '<ns>([^<]*)</ns>', 1) AS INTEGER) AS ns,
           regexp_extract(page_xml, '<redirect title="([^"]*)"', 1) AS r,
           regexp_matches(page_xml, '<redirect ') AS has_redirect,
           regexp_extract(page_xml, '(?s)<text[^>]*[^/]>(.*)</text>', 1) AS x
    FROM wiki_pages
), pages AS (
    SELECT page_id,
           replace(replace(replace(replace(replace(t, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS page_title,
           ns,
           CASE WHEN has_redirect THEN replace(replace(replace(replace(replace(r, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS redirect_title,
           replace(replace(replace(replace(replace(x, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS text
    FROM raw
), spans AS (
    SELECT page_id, page_title, unnest(l) AS span, generate_subscripts(l, 1) - 1 AS pos
    FROM (SELECT page_id, page_title, regexp_extract_all(text, '\[\[([^\n]*?)\]\]', 1) AS l FROM pages)
), cut AS (
    SELECT page_id, page_title, pos, split_part(split_part(span, '|', 1), '#', 1) AS c FROM spans
), links AS (
    SELECT page_id, page_title,
           CAST(row_number() OVER (PARTITION BY page_id ORDER BY pos) - 1 AS INTEGER) AS pos,
           upper(left(c, 1)) || substr(c, 2) AS target
    FROM cut WHERE c <> '' AND NOT contains(c, ':')
), titles AS (
    SELECT DISTINCT page_title FROM pages
), edges AS (
    SELECT DISTINCT l.page_title AS src_title, l.target AS dst_title
    FROM links l WHERE l.target IN (SELECT page_title FROM titles)
)
, adj AS (
    SELECT p.page_id, p.page_title, coalesce(string_agg(l.target, chr(9) ORDER BY l.pos), '') AS joined
    FROM pages p LEFT JOIN links l ON p.page_id = l.page_id GROUP BY p.page_id, p.page_title
)
SELECT page_title || chr(9) || joined AS line FROM adj
