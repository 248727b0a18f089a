-- Final attempt of each run's detail request per lead, checking the document is the lead asked for.
WITH last AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, lead_id ORDER BY attempt DESC, response_id DESC) AS rn FROM lead_detail_responses
), f AS (
  SELECT run_id, lead_id, attempt AS attempts, status, status = 200 AS ok,
         CASE WHEN status = 200 AND json_valid(body) THEN json_extract_string(body, '$.id') END AS body_id
  FROM last WHERE rn = 1
)
SELECT *, CASE WHEN body_id IS NOT NULL THEN body_id = lead_id END AS same_id FROM f
