-- Final attempt of every search page request, with hit count, next cursor and whether it ends the day.
WITH last AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, search_day, page_no ORDER BY attempt DESC, response_id DESC) AS rn
  FROM search_responses
), f AS (
  SELECT run_id, search_day, page_no, attempt AS attempts, status, status = 200 AS ok,
         CASE WHEN status = 200 AND json_valid(body) THEN coalesce(json_array_length(body, '$.data'), 0) ELSE 0 END AS n_hits,
         CASE WHEN status = 200 AND json_valid(body) AND json_type(body, '$.cursor') = 'VARCHAR'
              AND json_extract_string(body, '$.cursor') <> '' THEN json_extract_string(body, '$.cursor') END AS next_cursor
  FROM last WHERE rn = 1
)
SELECT run_id, search_day, page_no, attempts, status, ok, CAST(n_hits AS INTEGER) AS n_hits, next_cursor,
       (ok AND next_cursor IS NULL) OR page_no = max(page_no) OVER (PARTITION BY run_id, search_day) AS last_page
FROM f
