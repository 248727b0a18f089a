-- Response statuses per organisation, endpoint and UTC hour.
WITH r AS (
  SELECT 'search' AS endpoint, run_id, status, received_at FROM search_responses
  UNION ALL
  SELECT 'activity', run_id, status, received_at FROM (SELECT DISTINCT * FROM activity_responses)
  UNION ALL
  SELECT 'detail', run_id, status, received_at FROM lead_detail_responses
)
SELECT i.org_id, r.endpoint, date_trunc('hour', timezone('UTC', r.received_at)) AS hour, r.status, count(*) AS n
FROM r LEFT JOIN ingest_runs i USING (run_id)
GROUP BY ALL
