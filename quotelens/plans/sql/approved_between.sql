WITH a AS (SELECT unit, family_no, version, min(changed_at) AS approved FROM status_history WHERE status_id = 15 GROUP BY unit, family_no, version)
SELECT q.unit, q.quote_id, a.approved FROM quotes q JOIN a ON a.unit = q.unit AND a.family_no = q.family_no AND a.version = q.version
WHERE a.approved >= TIMESTAMP '2022-01-01 00:00:00' AND a.approved < TIMESTAMP '2025-01-01 00:00:00'
