-- Lead hits of successful search pages, with their arrival order.
WITH pages AS (
  SELECT run_id, search_day, page_no, json_extract(body, '$.data[*]') AS els
  FROM search_responses WHERE status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
), hits AS (
  SELECT run_id, search_day, page_no, CAST(generate_subscripts(els, 1) - 1 AS INTEGER) AS pos, unnest(els) AS el FROM pages
)
SELECT run_id, search_day, page_no, pos, json_extract_string(el, '$.id') AS lead_id
FROM hits
WHERE json_extract_string(el, '$.__object_type') = 'lead' AND json_type(el, '$.id') = 'VARCHAR'
