SELECT unit, quote_id, created_at FROM quotes WHERE created_at >= TIMESTAMP '2022-01-01 00:00:00' AND created_at < TIMESTAMP '2025-01-01 00:00:00'
