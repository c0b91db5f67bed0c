WITH v AS (
    SELECT pageTitle AS page_title, to_timestamp("timestamp")::TIMESTAMP AS ts, CAST("count" AS BIGINT) AS views
    FROM view_records
)
SELECT page_title, ts, views FROM v
