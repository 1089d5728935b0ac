SELECT q.unit, q.quote_id FROM quotes q JOIN quote_results r ON r.unit = q.unit AND r.quote_id = q.quote_id
WHERE q.customer_type_id = 2 AND (CASE WHEN regexp_full_match(trim(r.ndata13), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.ndata13) AS INTEGER) END) = 24
