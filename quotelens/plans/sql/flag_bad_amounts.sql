SELECT unit, attr_id, CASE WHEN value IS NULL THEN NULL ELSE regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') END AS valid FROM item_attributes WHERE kind = 'Currency'
