SELECT event_id, unit, family_no, version, status_id, changed_at, loaded_at FROM status_history
QUALIFY row_number() OVER (PARTITION BY unit, event_id ORDER BY loaded_at DESC, changed_at DESC, status_id DESC) = 1
