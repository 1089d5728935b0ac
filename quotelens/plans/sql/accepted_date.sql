SELECT unit, quote_id, CASE WHEN status_id = 5 THEN modified_at END AS accepted FROM quotes
