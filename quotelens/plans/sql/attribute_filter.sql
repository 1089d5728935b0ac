SELECT unit, attr_id, item_id, attr_code FROM item_attributes WHERE attr_code IN ('mb_price_result', 'result_nrc', 'result_reve', 'RNL_prev_rev_result', 'location_city_ui', 'location_city_b_ui', 'location_street_b_ui', 'speed_ui', 'access_type_ui', 'access_type_b_ui', 'access_ui', 'sla_ui')
