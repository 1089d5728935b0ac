SELECT * FROM quotes
QUALIFY row_number() OVER (PARTITION BY unit, quote_id ORDER BY modified_at DESC NULLS LAST) = 1
