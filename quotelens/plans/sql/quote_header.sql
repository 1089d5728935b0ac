SELECT q.unit, q.quote_id, s.label AS status, c.label AS cust_type,
  u.last_name || ' ' || u.first_name AS salesman_name, u.country AS user_country, u.user_unit AS user_bu
FROM quotes q JOIN quote_results r ON r.unit = q.unit AND r.quote_id = q.quote_id
JOIN quote_codes s ON s.unit = q.unit AND s.code_set = 'status' AND s.code_id = q.status_id
JOIN quote_codes c ON c.unit = q.unit AND c.code_set = 'customer_type' AND c.code_id = q.customer_type_id
JOIN salespeople u ON u.unit = q.unit AND u.user_id = q.created_by
