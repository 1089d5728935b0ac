SELECT code_id, label FROM quote_codes
WHERE unit = 'PL' AND code_set = 'customer_type' AND code_id IN (SELECT customer_type_id FROM quotes WHERE unit = 'PL')
UNION SELECT CAST(NULL AS BIGINT) AS code_id, 'All' AS label
