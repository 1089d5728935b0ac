WITH ip AS (
  SELECT i.*, p.product_code, p.subordinate, p.rule_family
  FROM quote_items i LEFT JOIN products p ON p.unit = i.unit AND p.product_id = i.product_id
),
home_lob AS (SELECT DISTINCT product_code, lob FROM products WHERE unit = 'PL' AND lob IS NOT NULL),
lob_rows AS (
  SELECT ip.unit, ip.quote_id, h.lob, coalesce((CASE WHEN regexp_full_match(trim(a.value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(a.value) AS DOUBLE) END), 0.0) AS amount
  FROM ip JOIN home_lob h ON h.product_code = ip.product_code
          JOIN item_attributes a ON a.unit = ip.unit AND a.item_id = ip.item_id AND a.attr_code = 'result_reve'
  WHERE ip.counted = 'T' AND ip.subordinate = 'N'
),
lob_revenue AS (SELECT unit, quote_id, lob, sum(amount) AS lob_val FROM lob_rows GROUP BY unit, quote_id, lob)
SELECT q.unit, q.family_no, q.version,
  max(CASE WHEN l.lob = 'Data' THEN l.lob_val END) AS data, max(CASE WHEN l.lob = 'Internet' THEN l.lob_val END) AS internet,
  max(CASE WHEN l.lob = 'Other' THEN l.lob_val END) AS other, max(CASE WHEN l.lob = 'Voice' THEN l.lob_val END) AS voice,
  max(CASE WHEN l.lob = 'Colo' THEN l.lob_val END) AS colo
FROM lob_revenue l JOIN quotes q ON q.unit = l.unit AND q.quote_id = l.quote_id
GROUP BY q.unit, q.quote_id, q.family_no, q.version
