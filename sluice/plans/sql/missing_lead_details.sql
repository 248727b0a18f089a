-- Leads with activities but no successful detail document, with requests made and the last status.
WITH leads AS (SELECT DISTINCT lead_id FROM activity_responses WHERE status = 200),
missing AS (SELECT lead_id FROM leads WHERE lead_id NOT IN (SELECT lead_id FROM lead_detail_responses WHERE status = 200)),
asked AS (
  SELECT lead_id, count(DISTINCT run_id) AS requests, arg_max(status, (received_at, response_id)) AS last_status
  FROM lead_detail_responses GROUP BY lead_id
)
SELECT m.lead_id, coalesce(a.requests, 0) AS requests, a.last_status
FROM missing m LEFT JOIN asked a USING (lead_id)
