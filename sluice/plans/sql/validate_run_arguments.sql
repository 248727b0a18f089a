-- Each run's raw arguments checked and resolved to its effective settings.
WITH r AS (
  SELECT *,
    (start_date IS NULL OR start_date = '' OR (regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL))
    AND (end_date IS NULL OR end_date = '' OR (regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(end_date, '%Y-%m-%d') IS NOT NULL)) AS dates_ok,
    CAST(timezone('UTC', started_at) AS DATE) AS today
  FROM ingest_runs
), v AS (
  SELECT *,
    CASE WHEN NOT dates_ok THEN 'bad_date'
         WHEN output_format IS NOT NULL AND output_format NOT IN ('parquet', 'json') THEN 'bad_output_format'
         WHEN max_pages <= 0 THEN 'bad_max_pages' END AS reason,
    CASE WHEN dates_ok THEN coalesce(CAST(try_strptime(nullif(start_date, ''), '%Y-%m-%d') AS DATE), CAST(today - INTERVAL 1 DAY AS DATE)) END AS window_start,
    CASE WHEN dates_ok THEN coalesce(CAST(try_strptime(nullif(end_date, ''), '%Y-%m-%d') AS DATE), today) END AS window_end
  FROM r
)
SELECT run_id, reason IS NULL AS valid, reason, window_start, window_end,
       CASE WHEN reason IS NULL THEN CAST(greatest(window_end - window_start + 1, 0) AS INTEGER) END AS n_days,
       CAST(least(greatest(page_size, 1), 200) AS INTEGER) AS search_page_size,
       CAST(least(greatest(page_size, 1), 100) AS INTEGER) AS activity_page_size,
       coalesce(lower(trim(fetch_lead_details)) = 'true', false) AS details,
       coalesce(output_format, 'parquet') AS output_format
FROM v
