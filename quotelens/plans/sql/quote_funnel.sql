WITH event AS (
  SELECT unit, family_no, version, min(changed_at) FILTER (WHERE status_id = 8) AS sent,
    min(changed_at) FILTER (WHERE status_id = 15) AS approved, min(changed_at) FILTER (WHERE status_id = 5) AS accepted
  FROM status_history GROUP BY ALL
)
SELECT q.unit, CAST(date_trunc('month', q.created_at) AS DATE) AS month, count(*) AS quotes, count(e.sent) AS sent,
  count(e.approved) AS approved, count(e.accepted) AS accepted,
  median(date_diff('microsecond', q.created_at, e.approved) / 86400000000.0) AS median_days
FROM quotes q LEFT JOIN event e ON e.unit = q.unit AND e.family_no = q.family_no AND e.version = q.version
GROUP BY 1, 2
