SELECT unit, quote_id, modified_at FROM quotes WHERE modified_at >= TIMESTAMP '2022-01-01 00:00:00' AND modified_at < TIMESTAMP '2025-01-01 00:00:00'
