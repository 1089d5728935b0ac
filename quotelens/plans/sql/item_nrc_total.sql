WITH ip AS (
  SELECT i.*, p.product_code, p.subordinate, p.rule_family
  FROM quote_items i LEFT JOIN products p ON p.unit = i.unit AND p.product_id = i.product_id
)
SELECT q.unit, q.quote_id, (SELECT sum(coalesce((CASE WHEN regexp_full_match(trim(a.value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(a.value) AS DOUBLE) END), 0.0)) FROM ip JOIN item_attributes a ON a.unit = ip.unit AND a.item_id = ip.item_id
      WHERE ip.unit = q.unit AND ip.quote_id = q.quote_id AND ip.counted = 'T' AND ip.subordinate = 'N' AND a.attr_code IN ('nrc_ui', 'non_recurring_revenue_ui')) AS nrc FROM quotes q
