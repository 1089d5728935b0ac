SELECT q.unit, q.quote_id, d.dict_id FROM quotes q
LEFT JOIN dictionaries d ON d.unit = q.unit AND d.name = 'dict_speed'
  AND (d.country_code = q.country_code OR d.country_code = 'ALL')
  AND d.valid_from <= q.created_at AND (d.valid_to IS NULL OR q.created_at <= d.valid_to)
