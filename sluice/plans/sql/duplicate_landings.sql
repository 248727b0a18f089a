-- Activities landed by more than one run.
WITH d AS (SELECT DISTINCT * FROM activity_responses),
pages AS (
  SELECT run_id, lead_id, json_extract(body, '$.data[*]') AS els
  FROM d WHERE status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
), recs AS (SELECT run_id, lead_id, json_extract_string(unnest(els), '$.id') AS id FROM pages)
SELECT id, min(lead_id) AS lead_id, count(DISTINCT run_id) AS runs, count(*) AS copies,
       min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM recs WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT run_id) >= 2
