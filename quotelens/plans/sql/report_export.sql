SELECT q.unit, q.quote_id, q.family_no, q.version, s.label AS status, trim(q.customer_name) AS customer_name, q.created_at,
  'EUR' AS currency, TIMESTAMP '2026-07-01 06:00:00' AS generated_at, 'reporting' AS generated_by
FROM quotes q JOIN quote_codes s ON s.unit = q.unit AND s.code_set = 'status' AND s.code_id = q.status_id
