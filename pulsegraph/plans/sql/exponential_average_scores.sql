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
, framed AS (
    SELECT page_title, ts, views,
           list(views) OVER (PARTITION BY page_title ORDER BY ts, views ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS fr
    FROM v
)
SELECT page_title, ts, views, 0.25 * fr[1] + 0.25 * fr[2] + 0.5 * fr[3] AS ema
FROM framed WHERE len(fr) = 3
