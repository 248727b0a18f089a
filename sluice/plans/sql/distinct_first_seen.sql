-- Each run's lead hits kept once at first arrival, ranked by arrival.
WITH pages AS (
  SELECT run_id, search_day, page_no, json_extract(body, '$.data[*]') AS els
  FROM search_responses WHERE status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
), hits AS (
  SELECT run_id, search_day, page_no, CAST(generate_subscripts(els, 1) - 1 AS INTEGER) AS pos, unnest(els) AS el FROM pages
), leads AS (
  SELECT run_id, search_day, page_no, pos, json_extract_string(el, '$.id') AS lead_id
  FROM hits WHERE json_extract_string(el, '$.__object_type') = 'lead' AND json_extract_string(el, '$.id') IS NOT NULL
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, lead_id ORDER BY search_day, page_no, pos) AS k FROM leads
)
SELECT run_id, lead_id, row_number() OVER (PARTITION BY run_id ORDER BY search_day, page_no, pos, lead_id) AS seq,
       search_day, page_no, pos
FROM firsts WHERE k = 1
