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
rate_version AS (
  SELECT q.unit, q.quote_id,
    (SELECT d.dict_id FROM dictionaries d
      WHERE d.unit = 'PL' AND d.name = 'com_exchange_rates'
        AND d.valid_from <= q.created_at AND (d.valid_to IS NULL OR q.created_at <= d.valid_to)
      ORDER BY d.valid_from DESC, d.dict_id DESC LIMIT 1) AS dict_id
  FROM quotes q
),
rate_row AS (
  SELECT v.unit, v.quote_id, v.dict_id,
    (SELECT r.cells FROM dictionary_rows r
      WHERE r.unit = 'PL' AND r.dict_id = v.dict_id AND r.cells[1] = 'EUR'
      ORDER BY r.code LIMIT 1) AS cells,
    (SELECT d.titles FROM dictionaries d WHERE d.unit = 'PL' AND d.dict_id = v.dict_id) AS titles
  FROM rate_version v
),
rate_cell AS (
  SELECT unit, quote_id, dict_id, cells, list_position(titles, unit) AS pos,
         CASE WHEN list_position(titles, unit) IS NOT NULL THEN cells[list_position(titles, unit)] END AS cell
  FROM rate_row
),
rates AS (
  SELECT unit, quote_id,
    CASE WHEN dict_id IS NULL OR cells IS NULL THEN NULL
         WHEN pos IS NULL THEN 0.0
         WHEN cell IS NULL THEN 0.0
         WHEN regexp_full_match(trim(cell), '[+-]?[0-9]+(\.[0-9]+)?') AND CAST(trim(cell) AS DOUBLE) <> 0
           THEN 1.0 / CAST(trim(cell) AS DOUBLE)
         ELSE NULL END AS rate
  FROM rate_cell
),
rollups AS (
WITH ip AS (
  SELECT i.*, p.product_code, p.subordinate, p.rule_family
  FROM quote_items i LEFT JOIN products p ON p.unit = i.unit AND p.product_id = i.product_id
)
SELECT q.unit, q.quote_id, (SELECT sum(coalesce((CASE WHEN regexp_full_match(trim(a.value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(a.value) AS DOUBLE) END), 0.0)) FROM ip JOIN item_attributes a ON a.unit = ip.unit AND a.item_id = ip.item_id
      WHERE ip.unit = q.unit AND ip.quote_id = q.quote_id AND ip.counted = 'T' AND ip.subordinate = 'N' AND a.attr_code IN ('PT_recurring_reve_ui')) AS old_mrc, (SELECT sum(coalesce((CASE WHEN regexp_full_match(trim(a.value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(a.value) AS DOUBLE) END), 0.0)) FROM ip JOIN item_attributes a ON a.unit = ip.unit AND a.item_id = ip.item_id
      WHERE ip.unit = q.unit AND ip.quote_id = q.quote_id AND ip.counted = 'T' AND ip.subordinate = 'N' AND a.attr_code IN ('result_cost')) AS opex,
  (SELECT sum(coalesce((CASE WHEN regexp_full_match(trim(a.value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(a.value) AS DOUBLE) END), 0.0)) FROM ip JOIN item_attributes a ON a.unit = ip.unit AND a.item_id = ip.item_id
      WHERE ip.unit = q.unit AND ip.quote_id = q.quote_id AND ip.counted = 'T' AND ip.subordinate = 'N' AND a.attr_code IN ('PT_monthly_opex_ui')) AS old_opex,
  (SELECT sum(coalesce((CASE WHEN regexp_full_match(trim(a.value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(a.value) AS DOUBLE) END), 0.0)) FROM ip JOIN item_attributes a ON a.unit = ip.unit AND a.item_id = ip.item_id
      WHERE ip.unit = q.unit AND ip.quote_id = q.quote_id AND ip.counted = 'T' AND ip.subordinate = 'N' AND a.attr_code IN ('capex_network_ui', 'capex_network_ui1', 'capex_network_ui2', 'network_capex_ui')) AS network_capex,
  (SELECT sum(coalesce((CASE WHEN regexp_full_match(trim(a.value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(a.value) AS DOUBLE) END), 0.0)) FROM ip JOIN item_attributes a ON a.unit = ip.unit AND a.item_id = ip.item_id
      WHERE ip.unit = q.unit AND ip.quote_id = q.quote_id AND ip.counted = 'T' AND a.attr_code IN ('result_capex')) AS item_capex
FROM quotes q
),
counts AS (
WITH ip AS (
  SELECT i.*, p.product_code, p.subordinate, p.rule_family
  FROM quote_items i LEFT JOIN products p ON p.unit = i.unit AND p.product_id = i.product_id
)
SELECT ip.unit, ip.quote_id, count(*) AS all_items, count(*) FILTER (WHERE ip.renewal = 'T') AS renewed_items
FROM ip JOIN quotes q ON q.unit = ip.unit AND q.quote_id = ip.quote_id
WHERE ip.counted = 'T' AND ip.subordinate = 'N' GROUP BY ip.unit, ip.quote_id
),
header AS (
SELECT q.unit, q.quote_id, s.label AS status, c.label AS cust_type,
  u.last_name || ' ' || u.first_name AS salesman_name, u.country AS user_country, u.user_unit AS user_bu
FROM quotes q JOIN quote_results r ON r.unit = q.unit AND r.quote_id = q.quote_id
JOIN quote_codes s ON s.unit = q.unit AND s.code_set = 'status' AND s.code_id = q.status_id
JOIN quote_codes c ON c.unit = q.unit AND c.code_set = 'customer_type' AND c.code_id = q.customer_type_id
JOIN salespeople u ON u.unit = q.unit AND u.user_id = q.created_by
)
SELECT q.unit, CAST(date_trunc('month', q.created_at) AS DATE) AS month, l.lob, count(*) AS quotes, sum(l.lob_val * x.rate) AS lob_val,
  sum((CASE WHEN regexp_full_match(trim(r.ndata1), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.ndata1) AS DOUBLE) WHEN trim(r.ndata1) = '' THEN 0.0 END) * x.rate) AS one_off_opex,
  sum((CASE WHEN regexp_full_match(trim(r.ndata2), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.ndata2) AS DOUBLE) WHEN trim(r.ndata2) = '' THEN 0.0 END) * x.rate) AS tot_capex,
  sum((CASE WHEN regexp_full_match(trim(r.ndata4), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.ndata4) AS DOUBLE) WHEN trim(r.ndata4) = '' THEN 0.0 END) * x.rate) AS ndata4,
  sum((CASE WHEN regexp_full_match(trim(r.ndata10), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.ndata10) AS DOUBLE) WHEN trim(r.ndata10) = '' THEN 0.0 END) * x.rate) AS npv,
  sum((CASE WHEN regexp_full_match(trim(r.ndata12), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.ndata12) AS DOUBLE) WHEN trim(r.ndata12) = '' THEN 0.0 END) * x.rate) AS non_recur_reve,
  sum((CASE WHEN regexp_full_match(trim(r.ndata16), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.ndata16) AS DOUBLE) WHEN trim(r.ndata16) = '' THEN 0.0 END) * x.rate) AS tot_rec_cost,
  sum((CASE WHEN regexp_full_match(trim(r.ndata17), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.ndata17) AS DOUBLE) WHEN trim(r.ndata17) = '' THEN 0.0 END) * x.rate) AS tot_rec_reve,
  sum((CASE WHEN regexp_full_match(trim(r.ndata18), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.ndata18) AS DOUBLE) WHEN trim(r.ndata18) = '' THEN 0.0 END) * x.rate) AS result_mbp,
  sum((CASE WHEN regexp_full_match(trim(r.ndata20), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.ndata20) AS DOUBLE) WHEN trim(r.ndata20) = '' THEN 0.0 END) * x.rate) AS result_sugst_price,
  sum((CASE WHEN regexp_full_match(trim(r.ndata23), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.ndata23) AS DOUBLE) WHEN trim(r.ndata23) = '' THEN 0.0 END) * x.rate) AS tot_prev_reve,
  sum((CASE WHEN regexp_full_match(trim(r.vdata5), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.vdata5) AS DOUBLE) WHEN trim(r.vdata5) = '' THEN 0.0 END) * x.rate) AS tot_mon_recur_reve,
  sum((CASE WHEN regexp_full_match(trim(r.vdata23), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.vdata23) AS DOUBLE) WHEN trim(r.vdata23) = '' THEN 0.0 END) * x.rate) AS reve_change_test,
  sum(coalesce((CASE WHEN regexp_full_match(trim(r.vdata26), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.vdata26) AS DOUBLE) WHEN trim(r.vdata26) = '' THEN 0.0 END), 0.0) * x.rate) AS result_rpp_gm,
  sum(coalesce((CASE WHEN regexp_full_match(trim(r.vdata25), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.vdata25) AS DOUBLE) WHEN trim(r.vdata25) = '' THEN 0.0 END), 0.0) * x.rate) AS result_rpp_pb,
  sum(m.old_mrc * x.rate) AS old_mrc,
  sum(m.opex * x.rate) AS opex,
  sum(m.old_opex * x.rate) AS old_opex,
  sum(m.network_capex * x.rate) AS network_capex,
  sum(m.item_capex * x.rate) AS item_capex,
  sum(((CASE WHEN regexp_full_match(trim(r.vdata5), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.vdata5) AS DOUBLE) WHEN trim(r.vdata5) = '' THEN 0.0 END) - coalesce((CASE WHEN regexp_full_match(trim(r.ndata23), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.ndata23) AS DOUBLE) WHEN trim(r.ndata23) = '' THEN 0.0 END), m.old_mrc, 0.0)) * x.rate) AS mrc_change,
  sum(c.all_items) AS all_items,
  sum(c.renewed_items) AS renewed_items
FROM header h JOIN quotes q ON q.unit = h.unit AND q.quote_id = h.quote_id
JOIN quote_results r ON r.unit = q.unit AND r.quote_id = q.quote_id
JOIN rates x ON x.unit = q.unit AND x.quote_id = q.quote_id
JOIN rollups m ON m.unit = q.unit AND m.quote_id = q.quote_id
LEFT JOIN counts c ON c.unit = q.unit AND c.quote_id = q.quote_id
LEFT JOIN lob_revenue l ON l.unit = q.unit AND l.quote_id = q.quote_id
GROUP BY 1, 2, 3
