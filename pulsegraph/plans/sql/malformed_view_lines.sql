
WITH s AS (SELECT line_id, line, string_split(regexp_replace(coalesce(line, ''), '\t+$', ''), chr(9)) AS f FROM view_lines)
SELECT line_id, line, CASE WHEN len(f) < 3 THEN 'missing_count' ELSE 'bad_count' END AS reason
FROM s WHERE len(f) < 3 OR NOT regexp_full_match(f[3], '[+-]?[0-9]+')
