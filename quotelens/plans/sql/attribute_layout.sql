SELECT unit, attr_id, attr_code, CASE WHEN attr_code = 'mb_price_result' THEN 5 WHEN attr_code = 'result_nrc' THEN 10 WHEN attr_code = 'result_reve' THEN 15 WHEN attr_code = 'RNL_prev_rev_result' THEN 17 WHEN attr_code = 'location_city_ui' THEN 20 WHEN attr_code = 'location_city_b_ui' THEN 23 WHEN attr_code = 'location_street_b_ui' THEN 25 WHEN attr_code = 'speed_ui' THEN 30 WHEN attr_code = 'access_type_ui' THEN 40 WHEN attr_code = 'access_type_b_ui' THEN 45 WHEN attr_code = 'access_ui' THEN 45 WHEN attr_code = 'sla_ui' THEN 50 ELSE 100 END AS rank, label FROM item_attributes
