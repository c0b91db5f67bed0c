WITH split_lines AS (
    SELECT line_id, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
    FROM view_lines
), valid AS (
    SELECT f[1] AS page_title,
           try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS ts,
           TRY_CAST(f[3] AS BIGINT) AS views
    FROM split_lines
    WHERE len(f) = 3 AND regexp_full_match(f[3], '[+-]?[0-9]+')
), rows AS (
    SELECT DISTINCT page_title, ts AS "timestamp", views FROM valid WHERE ts IS NOT NULL AND views IS NOT NULL
), bad_keys AS (
    SELECT page_title, "timestamp" FROM rows
    GROUP BY page_title, "timestamp"
    HAVING count(*) > 1 OR max(length(page_title)) > 512 OR max(views) > 2147483647 OR min(views) < -2147483648
)
SELECT page_title, "timestamp", CAST(views AS INTEGER) AS views FROM rows
WHERE (page_title, "timestamp") NOT IN (SELECT (page_title, "timestamp") FROM bad_keys)
