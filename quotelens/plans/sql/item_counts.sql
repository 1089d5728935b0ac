WITH ip AS (
  SELECT i.*, p.product_code, p.subordinate, p.rule_family
  FROM quote_items i LEFT JOIN products p ON p.unit = i.unit AND p.product_id = i.product_id
)
SELECT ip.unit, ip.quote_id, count(*) AS all_items, count(*) FILTER (WHERE ip.renewal = 'T') AS renewed_items
FROM ip JOIN quotes q ON q.unit = ip.unit AND q.quote_id = ip.quote_id
WHERE ip.counted = 'T' AND ip.subordinate = 'N' GROUP BY ip.unit, ip.quote_id
