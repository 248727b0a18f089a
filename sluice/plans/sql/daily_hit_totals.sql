-- Lead hits per run and window day with their running total, days without hits included.
WITH runs AS (
  SELECT run_id,
         coalesce(CAST(try_strptime(nullif(start_date, ''), '%Y-%m-%d') AS DATE), CAST(CAST(timezone('UTC', started_at) AS DATE) - INTERVAL 1 DAY AS DATE)) AS ws,
         coalesce(CAST(try_strptime(nullif(end_date, ''), '%Y-%m-%d') AS DATE), CAST(timezone('UTC', started_at) AS DATE)) AS we
  FROM ingest_runs WHERE run_id IN (SELECT run_id FROM search_responses)
), days AS (
  SELECT run_id, CAST(unnest(generate_series(ws, we, INTERVAL 1 DAY)) AS DATE) AS search_day FROM runs WHERE ws <= we
), hits AS (
  SELECT run_id, search_day, unnest(json_extract(body, '$.data[*]')) AS el
  FROM search_responses WHERE status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'
), per_day AS (
  SELECT run_id, search_day, count(*) AS fetched FROM hits
  WHERE json_extract_string(el, '$.__object_type') = 'lead' GROUP BY ALL
)
SELECT d.run_id, d.search_day, coalesce(p.fetched, 0) AS fetched,
       sum(coalesce(p.fetched, 0)) OVER (PARTITION BY d.run_id ORDER BY d.search_day) AS total
FROM days d LEFT JOIN per_day p USING (run_id, search_day)
