-- Search days a run cut short at its page cap.
WITH last AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, search_day, page_no ORDER BY attempt DESC, response_id DESC) AS rn FROM search_responses
), pages AS (
  SELECT run_id, search_day, page_no, status,
         CASE WHEN status = 200 AND json_valid(body) AND json_type(body, '$.cursor') = 'VARCHAR'
              AND json_extract_string(body, '$.cursor') <> '' THEN true ELSE false END AS has_cursor
  FROM last WHERE rn = 1
), days AS (
  SELECT run_id, search_day, CAST(count(*) AS INTEGER) AS pages, arg_max(status = 200 AND has_cursor, page_no) AS cut
  FROM pages GROUP BY ALL
), hits AS (
  SELECT run_id, search_day, sum(json_array_length(body, '$.data')) AS hits
  FROM search_responses WHERE status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY' GROUP BY ALL
)
SELECT d.run_id, d.search_day, d.pages, coalesce(h.hits, 0) AS hits
FROM days d JOIN ingest_runs r USING (run_id) LEFT JOIN hits h USING (run_id, search_day)
WHERE d.cut AND d.pages = r.max_pages
