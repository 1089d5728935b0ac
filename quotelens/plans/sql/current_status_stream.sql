WITH e AS (SELECT DISTINCT * FROM status_history)
SELECT unit, family_no, version, arg_max(status_id, (changed_at, event_id)) AS status_id, max(changed_at) AS since,
  count(DISTINCT event_id) AS events
FROM e GROUP BY unit, family_no, version
