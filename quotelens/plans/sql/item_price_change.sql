WITH ip AS (
  SELECT i.*, p.product_code, p.subordinate, p.rule_family
  FROM quote_items i LEFT JOIN products p ON p.unit = i.unit AND p.product_id = i.product_id
),
fv_ranked AS (
  SELECT unit, item_id, attr_code, value,
         row_number() OVER (PARTITION BY unit, item_id, attr_code ORDER BY attr_id) AS rn
  FROM item_attributes WHERE attr_code IN ('result_reve', 'user_price_result', 'result_minimal_price', 'result_sgst_price', 'RNL_prev_rev_ui', 'PT_recurring_reve_ui', 'RNL_price_change_input', 'PT_RNL_mnth_bn')
),
fv AS (
  SELECT unit, item_id,
    max(CASE WHEN attr_code = 'result_reve' THEN value END) AS "result_reve",
    max(CASE WHEN attr_code = 'user_price_result' THEN value END) AS "user_price_result",
    max(CASE WHEN attr_code = 'result_minimal_price' THEN value END) AS "result_minimal_price",
    max(CASE WHEN attr_code = 'result_sgst_price' THEN value END) AS "result_sgst_price",
    max(CASE WHEN attr_code = 'RNL_prev_rev_ui' THEN value END) AS "RNL_prev_rev_ui",
    max(CASE WHEN attr_code = 'PT_recurring_reve_ui' THEN value END) AS "PT_recurring_reve_ui",
    max(CASE WHEN attr_code = 'RNL_price_change_input' THEN value END) AS "RNL_price_change_input",
    max(CASE WHEN attr_code = 'PT_RNL_mnth_bn' THEN value END) AS "PT_RNL_mnth_bn"
  FROM fv_ranked WHERE rn = 1 GROUP BY unit, item_id
),
rr AS (
  SELECT ip.unit, ip.item_id, ip.quote_id, ip.renewal, ip.handle_pt,
    CASE WHEN ip.renewal <> 'T' OR ip.renewal IS NULL THEN 0.0
         WHEN ip.rule_family = 'voice' THEN coalesce((CASE WHEN regexp_full_match(trim(fv.result_minimal_price), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(fv.result_minimal_price) AS DOUBLE) END), 0.0)
         WHEN ip.product_code = 'equipment' THEN coalesce((CASE WHEN regexp_full_match(trim(fv.result_reve), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(fv.result_reve) AS DOUBLE) END), 0.0)
         WHEN ip.product_code = 'colo' THEN coalesce((CASE WHEN regexp_full_match(trim(fv.user_price_result), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(fv.user_price_result) AS DOUBLE) END), 0.0)
         ELSE coalesce((CASE WHEN regexp_full_match(trim(fv.result_sgst_price), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(fv.result_sgst_price) AS DOUBLE) END), 0.0) END AS renewal_revenue,
    coalesce((CASE WHEN regexp_full_match(trim(fv.PT_recurring_reve_ui), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(fv.PT_recurring_reve_ui) AS DOUBLE) END), 0.0) AS pt_prev, coalesce((CASE WHEN regexp_full_match(trim(fv.RNL_prev_rev_ui), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(fv.RNL_prev_rev_ui) AS DOUBLE) END), 0.0) AS rnl_prev
  FROM ip LEFT JOIN fv ON fv.unit = ip.unit AND fv.item_id = ip.item_id
),
pv AS (
  SELECT rr.*, CASE WHEN q.change_terms = 'Y' AND rr.handle_pt = 'T' THEN rr.pt_prev ELSE rr.rnl_prev END AS prev
  FROM rr JOIN quotes q ON q.unit = rr.unit AND q.quote_id = rr.quote_id
)
SELECT unit, item_id, CASE WHEN renewal = 'T' AND prev > 0 THEN (prev - renewal_revenue) / prev ELSE 0.0 END AS price_change FROM pv
