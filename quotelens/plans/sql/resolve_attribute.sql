SELECT unit, attr_id, CASE WHEN mode = 'DUAL' THEN dual_value ELSE value END AS value_eff,
  CASE WHEN mode = 'DUAL' THEN dual_dict_name ELSE dict_name END AS dict_eff FROM item_attributes
