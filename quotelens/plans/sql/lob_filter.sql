WITH ip AS (
  SELECT i.*, p.product_code, p.subordinate, p.rule_family
  FROM quote_items i LEFT JOIN products p ON p.unit = i.unit AND p.product_id = i.product_id
),
home_lob AS (SELECT DISTINCT product_code, lob FROM products WHERE unit = 'PL' AND lob IS NOT NULL),
hits AS (
  SELECT DISTINCT ip.unit, ip.quote_id, h.lob FROM ip JOIN home_lob h ON h.product_code = ip.product_code
  WHERE ip.counted = 'T' AND ip.subordinate = 'N' AND h.lob IN ('Data', 'Voice')
)
SELECT h.unit, h.quote_id, h.lob FROM hits h JOIN quotes q ON q.unit = h.unit AND q.quote_id = h.quote_id
UNION ALL
SELECT q.unit, q.quote_id, CAST(NULL AS VARCHAR) AS lob FROM quotes q
WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.unit = q.unit AND h.quote_id = q.quote_id)
