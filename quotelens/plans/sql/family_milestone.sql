SELECT q.unit, q.quote_id, (SELECT min(h.changed_at) FROM status_history h
  WHERE h.unit = q.unit AND h.family_no = q.family_no AND h.status_id = 8) AS approval_filter FROM quotes q
