-- Final attempt of every activity page request, with record count, has_more and the cursor it yields.
WITH d AS (SELECT DISTINCT * FROM activity_responses),
last AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, lead_id, page_no ORDER BY attempt DESC, response_id DESC) AS rn FROM d
), f AS (
  SELECT *, status = 200 AS ok, status = 200 AND json_valid(body) AS parsed FROM last WHERE rn = 1
), g AS (
  SELECT *, CASE WHEN parsed AND json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data') ELSE 0 END AS n,
         CASE WHEN parsed AND json_type(body, '$.data') = 'ARRAY' AND json_array_length(body, '$.data') > 0
              THEN json_extract(body, '$.data[' || (json_array_length(body, '$.data') - 1) || ']') END AS last_el
  FROM f
)
SELECT run_id, lead_id, page_no, attempt AS attempts, status, ok, CAST(n AS INTEGER) AS n_records,
       CASE WHEN NOT ok THEN NULL WHEN parsed AND json_type(body, '$.has_more') = 'BOOLEAN'
            THEN CAST(json_extract(body, '$.has_more') AS BOOLEAN) ELSE false END AS has_more,
       before_cursor,
       CASE WHEN last_el IS NULL THEN NULL
            WHEN json_type(last_el, '$.activity_at') = 'VARCHAR' AND json_extract_string(last_el, '$.activity_at') <> ''
              THEN json_extract_string(last_el, '$.activity_at')
            WHEN json_type(last_el, '$.date_created') = 'VARCHAR' AND json_extract_string(last_el, '$.date_created') <> ''
              THEN json_extract_string(last_el, '$.date_created') END AS next_cursor
FROM g
