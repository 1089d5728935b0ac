SELECT q.unit, q.quote_id FROM quotes q WHERE EXISTS (
  SELECT 1 FROM status_history h WHERE h.unit = q.unit AND h.family_no = q.family_no AND h.version = q.version
    AND h.status_id IN (15) AND h.changed_at >= TIMESTAMP '2022-01-01 00:00:00' AND h.changed_at < TIMESTAMP '2025-01-01 00:00:00')
