WITH ip AS (
  SELECT i.*, p.product_code, p.subordinate, p.rule_family
  FROM quote_items i LEFT JOIN products p ON p.unit = i.unit AND p.product_id = i.product_id
)
SELECT unit, item_id, quote_id FROM ip WHERE counted = 'T' AND subordinate = 'N'
