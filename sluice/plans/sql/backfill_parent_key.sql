-- Each record's lead id, taken from the request only when the record has no lead_id key.
WITH d AS (SELECT DISTINCT * FROM activity_responses),
pages AS (
  SELECT response_id, lead_id AS requested_lead_id, json_extract(body, '$.data[*]') AS els
  FROM d WHERE status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
), recs AS (
  SELECT response_id, requested_lead_id, CAST(generate_subscripts(els, 1) - 1 AS INTEGER) AS pos, unnest(els) AS el FROM pages
), k AS (
  SELECT *, json_type(el, '$.lead_id') AS t, json_extract_string(el, '$.lead_id') AS own FROM recs
)
SELECT response_id, pos, requested_lead_id,
       CASE WHEN t IS NULL THEN requested_lead_id WHEN t = 'NULL' THEN NULL ELSE own END AS lead_id,
       CASE WHEN t IS NULL THEN 'absent' WHEN t = 'NULL' THEN 'null' WHEN own = requested_lead_id THEN 'same' ELSE 'other' END AS source
FROM k
