SELECT q.unit, q.quote_id, q.status_id FROM quotes q JOIN quote_results r ON r.unit = q.unit AND r.quote_id = q.quote_id
WHERE q.status_id = 15 AND (CASE WHEN regexp_full_match(trim(r.vdata2), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.vdata2) AS INTEGER) END) = 2
