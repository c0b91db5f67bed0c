
WITH s AS (SELECT line_id, line, string_split(regexp_replace(coalesce(line, ''), '\t+$', ''), chr(9)) AS f FROM view_lines),
c AS (
    SELECT line_id, line,
           CASE WHEN len(f) <> 3 THEN 'field_count'
                WHEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
                WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS BIGINT) IS NULL THEN 'bad_count'
           END AS reason
    FROM s
)
SELECT line_id, line, reason FROM c WHERE reason IS NOT NULL
