-- Each run's fetched leads split into ok and failed, with the records kept from pages before the failure.
WITH d AS (SELECT DISTINCT * FROM activity_responses),
last AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, lead_id, page_no ORDER BY attempt DESC, response_id DESC) AS rn FROM d
), f AS (
  SELECT run_id, lead_id, page_no, status, before_cursor,
         CASE WHEN status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data') ELSE 0 END AS n
  FROM last WHERE rn = 1
), fail AS (
  SELECT run_id, lead_id, min(page_no) AS fail_page FROM f
  WHERE status <> 200 OR (page_no > 0 AND before_cursor IS NULL) GROUP BY ALL
), walks AS (
  SELECT f.run_id, f.lead_id,
         max(fail.fail_page IS NOT NULL) AS failed,
         sum(CASE WHEN f.status = 200 AND (fail.fail_page IS NULL OR f.page_no < fail.fail_page) THEN f.n ELSE 0 END) AS kept
  FROM f LEFT JOIN fail USING (run_id, lead_id) GROUP BY ALL
), det AS (
  SELECT run_id, lead_id, arg_max(status, (attempt, response_id)) AS detail_status FROM lead_detail_responses GROUP BY ALL
)
SELECT w.run_id, w.lead_id, CASE WHEN w.failed THEN 'failed' ELSE 'ok' END AS outcome,
       CAST(w.kept AS BIGINT) AS records_kept, det.detail_status
FROM walks w LEFT JOIN det USING (run_id, lead_id)
