WITH r AS (SELECT a.unit, a.attr_id, q.family_no, q.version, i.item_id, a.attr_code
  FROM item_attributes a JOIN quote_items i ON i.unit = a.unit AND i.item_id = a.item_id
  JOIN quotes q ON q.unit = i.unit AND q.quote_id = i.quote_id
  JOIN products p ON p.unit = i.unit AND p.product_id = i.product_id WHERE lower(p.product_code) LIKE '%pricelist%'),
k AS (SELECT r.*, CASE WHEN attr_code = 'country_ui' THEN 5 WHEN attr_code = 'location_city_b_ui' THEN 10 WHEN attr_code = 'speed_ui' THEN 15 WHEN attr_code = 'result_sgst_price' THEN 20 WHEN attr_code = 'recurring_reve_ui' THEN 25 WHEN attr_code = 'result_mrc_discount' THEN 30 WHEN attr_code = 'result_decision_mkt' THEN 33 WHEN attr_code = 'nrc_sgst_result' THEN 35 WHEN attr_code = 'nrc_ui' THEN 40 WHEN attr_code = 'result_nrc_discount' THEN 45 WHEN attr_code = 'result_decision_nrc' THEN 50 WHEN attr_code = 'RNL_prev_rev_result' THEN 51 ELSE 100 END AS rank FROM r)
SELECT row_number() OVER (ORDER BY family_no DESC, version, item_id, rank, unit, attr_id) AS seq,
  unit, attr_id, family_no, version, item_id, rank FROM k
