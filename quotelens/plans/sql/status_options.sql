SELECT code_id, label FROM quote_codes WHERE unit = 'PL' AND code_set = 'status' UNION ALL SELECT 0 AS code_id, 'All' AS label
