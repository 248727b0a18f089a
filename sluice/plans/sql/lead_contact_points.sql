-- Current detail documents flattened to one row per contact email or phone.
WITH cur AS (
  SELECT lead_id, arg_max(body, (received_at, response_id)) AS body
  FROM lead_detail_responses WHERE status = 200 GROUP BY lead_id
), contacts AS (
  SELECT lead_id, json_extract(body, '$.contacts[*]') AS cs FROM cur
  WHERE json_valid(body) AND json_type(body, '$.contacts') = 'ARRAY'
), c AS (
  SELECT lead_id, CAST(generate_subscripts(cs, 1) - 1 AS INTEGER) AS pos_contact, unnest(cs) AS c FROM contacts
), points AS (
  SELECT lead_id, pos_contact, 'email' AS kind, c, json_extract(c, '$.emails[*]') AS ps, 'email' AS field
  FROM c WHERE json_type(c, '$.emails') = 'ARRAY'
  UNION ALL
  SELECT lead_id, pos_contact, 'phone', c, json_extract(c, '$.phones[*]'), 'phone'
  FROM c WHERE json_type(c, '$.phones') = 'ARRAY'
), p AS (
  SELECT lead_id, pos_contact, kind, c, field, CAST(generate_subscripts(ps, 1) - 1 AS INTEGER) AS pos_point, unnest(ps) AS p FROM points
)
SELECT lead_id, pos_contact, kind, pos_point,
       json_extract_string(c, '$.id') AS contact_id, json_extract_string(c, '$.name') AS contact_name,
       json_extract_string(p, '$.' || field) AS value
FROM p
