WITH v AS (
    SELECT pageTitle AS page_title, to_timestamp("timestamp")::TIMESTAMP AS ts, CAST("count" AS BIGINT) AS views
    FROM view_records
), framed AS (
    SELECT page_title, ts, views,
           list(views) OVER (PARTITION BY page_title ORDER BY ts, views ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS prev
    FROM v
), scored AS (
    SELECT page_title, ts, views,
           CASE WHEN views <> 0 THEN CAST(list_sum(list_transform(prev, lambda x: abs((views - x) // views))) // 5 AS BIGINT) END AS kdistance
    FROM framed WHERE len(prev) = 5
)
SELECT * FROM scored
