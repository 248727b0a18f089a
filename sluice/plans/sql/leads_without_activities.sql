-- Leads whose first activity page came back empty, and whether their detail still landed.
SELECT DISTINCT a.run_id, a.lead_id,
       EXISTS (SELECT 1 FROM lead_detail_responses d WHERE d.run_id = a.run_id AND d.lead_id = a.lead_id AND d.status = 200) AS detail_ok
FROM activity_responses a
WHERE a.page_no = 0 AND a.status = 200 AND json_valid(a.body)
  AND coalesce(CASE WHEN json_type(a.body, '$.data') = 'ARRAY' THEN json_array_length(a.body, '$.data') END, 0) = 0
