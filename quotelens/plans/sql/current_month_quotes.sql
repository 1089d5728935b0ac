SELECT unit, quote_id, created_at FROM quotes WHERE created_at >= TIMESTAMP '2024-03-01 00:00:00' AND created_at < TIMESTAMP '2024-04-02 00:00:00'
