WITH split_lines AS (
    SELECT line_id, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
    FROM view_lines
), valid AS (
    SELECT line_id, f[1] AS page_title,
           try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS ts,
           TRY_CAST(f[3] AS BIGINT) AS views
    FROM split_lines
    WHERE len(f) = 3 AND regexp_full_match(f[3], '[+-]?[0-9]+')
), v AS (
    SELECT line_id, page_title, ts, views FROM valid WHERE ts IS NOT NULL AND views IS NOT NULL
)
, recent AS (
    SELECT page_title, ts, views FROM v
    WHERE ts > (SELECT date_trunc('hour', max(ts)) + INTERVAL 1 HOUR FROM v) - INTERVAL 3 DAY
)
SELECT page_title, ts, views FROM recent
WHERE page_title NOT IN (SELECT page_title FROM recent WHERE views < 5)
