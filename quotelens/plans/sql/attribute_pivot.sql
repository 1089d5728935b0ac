WITH fv_ranked AS (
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
)
SELECT i.unit, i.item_id, fv."result_reve", fv."user_price_result", fv."result_minimal_price", fv."result_sgst_price", fv."RNL_prev_rev_ui", fv."PT_recurring_reve_ui", fv."RNL_price_change_input", fv."PT_RNL_mnth_bn"
FROM quote_items i LEFT JOIN fv ON fv.unit = i.unit AND fv.item_id = i.item_id
