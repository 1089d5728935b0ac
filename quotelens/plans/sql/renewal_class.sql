WITH ip AS (
  SELECT i.*, p.product_code, p.subordinate, p.rule_family
  FROM quote_items i LEFT JOIN products p ON p.unit = i.unit AND p.product_id = i.product_id
),
c AS (SELECT unit, quote_id, count(*) AS all_items, count(*) FILTER (WHERE renewal = 'T') AS renewed_items
      FROM ip WHERE counted = 'T' AND subordinate = 'N' GROUP BY unit, quote_id)
SELECT q.unit, q.quote_id, coalesce(c.all_items, 0) AS all_items, coalesce(c.renewed_items, 0) AS renewed_items,
  CASE WHEN coalesce(c.renewed_items, 0) = coalesce(c.all_items, 0) THEN 'Yes'
       WHEN coalesce(c.renewed_items, 0) = 0 THEN 'No' ELSE 'Mix' END AS class
FROM quotes q LEFT JOIN c ON c.unit = q.unit AND c.quote_id = q.quote_id
