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
lob_revenue AS (SELECT unit, quote_id, lob, sum(amount) AS lob_val FROM lob_rows GROUP BY unit, quote_id, lob),
n AS (SELECT unit, quote_id, count(*) AS n_lobs FROM lob_revenue GROUP BY unit, quote_id)
SELECT n.unit, n.quote_id, n.n_lobs, (SELECT sum(coalesce((CASE WHEN regexp_full_match(trim(a.value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(a.value) AS DOUBLE) END), 0.0)) FROM ip JOIN item_attributes a ON a.unit = ip.unit AND a.item_id = ip.item_id
      WHERE ip.unit = q.unit AND ip.quote_id = q.quote_id AND ip.counted = 'T' AND ip.subordinate = 'N' AND a.attr_code IN ('capex_network_ui', 'capex_network_ui1', 'capex_network_ui2', 'network_capex_ui')) * n.n_lobs AS matrix_network_capex
FROM n JOIN quotes q ON q.unit = n.unit AND q.quote_id = n.quote_id
