WITH decoded AS (
    SELECT line_id, file_name, CAST(landed_at AS TIMESTAMP) AS landed_at, line,
           array_to_string(list_transform(range(octet_length(line)),
               lambda i: chr(CAST('0x' || substr(hex(line), 2 * i + 1, 2) AS INTEGER))), '') AS text
    FROM dump_lines
), fields AS (
    SELECT *, string_split(text, ' ') AS f,
           CASE WHEN regexp_matches(file_name, '^pagecounts-[0-9]{8}-[0-9]{2}')
                    THEN strptime(substr(file_name, 12, 11), '%Y%m%d-%H')
                WHEN regexp_matches(file_name, '^[0-9]+[.]gz$')
                    THEN CAST(to_timestamp((CAST(regexp_extract(file_name, '^([0-9]+)', 1) AS BIGINT) // 3600) * 3600) AS TIMESTAMP)
           END AS ts
    FROM decoded
), typed AS (
    SELECT line_id, file_name, landed_at, line, ts, f[1] AS project, f[2] AS page_title, f[3] AS views_raw,
           coalesce(len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+'), false) AS valid,
           CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS views
    FROM fields
), landings AS (
    SELECT DISTINCT ts, file_name, landed_at FROM typed
), valid AS (
    SELECT ts, file_name, landed_at,
           lead(landed_at) OVER (PARTITION BY ts ORDER BY landed_at, file_name) AS valid_to
    FROM landings WHERE ts IS NOT NULL
)
SELECT t.page_title, t.ts, t.views, v.landed_at AS valid_from, v.valid_to
FROM typed t JOIN valid v ON t.file_name = v.file_name AND t.landed_at = v.landed_at
WHERE t.project = 'en' AND t.valid
