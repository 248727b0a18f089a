-- Every logical request across the three endpoints: attempts, final status and nominal backoff.
WITH r AS (
  SELECT 'search' AS endpoint, run_id, strftime(search_day, '%Y-%m-%d') AS request_key, page_no, attempt, status, response_id FROM search_responses
  UNION ALL
  SELECT DISTINCT 'activity', run_id, lead_id, page_no, attempt, status, response_id FROM activity_responses
  UNION ALL
  SELECT 'detail', run_id, lead_id, CAST(NULL AS INTEGER), attempt, status, response_id FROM lead_detail_responses
), last AS (
  SELECT *, row_number() OVER (PARTITION BY endpoint, run_id, request_key, page_no ORDER BY attempt DESC, response_id DESC) AS rn FROM r
)
SELECT endpoint, run_id, request_key, page_no, attempt AS attempts, status AS final_status, status = 200 AS ok,
       status = 429 OR status >= 500 AS retryable,
       CAST(coalesce((SELECT sum(least(0.5 * power(2, k - 1), 16)) FROM range(1, attempt) t(k)), 0) AS DOUBLE) AS backoff_s
FROM last WHERE rn = 1
