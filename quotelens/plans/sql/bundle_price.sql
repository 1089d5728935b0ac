WITH ip AS (
  SELECT i.*, p.product_code, p.subordinate, p.rule_family
  FROM quote_items i LEFT JOIN products p ON p.unit = i.unit AND p.product_id = i.product_id
),
reve AS (SELECT unit, item_id, sum(coalesce((CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(value) AS DOUBLE) END), 0.0)) AS reve FROM item_attributes WHERE attr_code = 'result_reve' GROUP BY unit, item_id)
SELECT b.unit, b.item_id, coalesce((
  SELECT sum(r.reve) FROM ip c JOIN reve r ON r.unit = c.unit AND r.item_id = c.item_id
  WHERE c.unit = b.unit AND c.parent_item_id = b.item_id AND c.product_code IN ('access', 'subscript', 'equipment')), 0.0) AS price
FROM ip b WHERE b.rule_family = 'voice' AND b.parent_item_id IS NULL
