SELECT unit, family_no, version, min(changed_at) FILTER (WHERE status_id = 15) AS approved,
  min(changed_at) FILTER (WHERE status_id = 5) AS accepted FROM status_history GROUP BY unit, family_no, version
