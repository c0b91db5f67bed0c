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
), points AS (
    SELECT page_title, ts, kdistance FROM scored WHERE kdistance > 2000
), marked AS (
    SELECT *, CASE WHEN epoch(ts) - epoch(lag(ts) OVER (PARTITION BY page_title ORDER BY ts)) <= 21600 THEN 0 ELSE 1 END AS is_new
    FROM points
), numbered AS (
    SELECT *, sum(is_new) OVER (PARTITION BY page_title ORDER BY ts ROWS UNBOUNDED PRECEDING) AS episode FROM marked
), episodes AS (
    SELECT page_title, episode, min(ts) AS start_timestamp, max(ts) AS end_timestamp, CAST(max(kdistance) AS BIGINT) AS highest_value
    FROM numbered GROUP BY page_title, episode
)
SELECT page_title, start_timestamp, end_timestamp, highest_value FROM episodes
