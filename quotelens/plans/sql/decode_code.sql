WITH a AS (
  SELECT unit, attr_id, CASE WHEN mode = 'DUAL' THEN dual_value ELSE value END AS v,
         CASE WHEN mode = 'DUAL' THEN dual_dict_name ELSE dict_name END AS d
  FROM item_attributes
)
SELECT a.unit, a.attr_id, dv.dict_id, r.cells[1] AS label
FROM a JOIN dictionaries dv ON dv.unit = a.unit AND dv.name = a.d
LEFT JOIN dictionary_rows r ON r.unit = a.unit AND r.dict_id = dv.dict_id AND substr(CAST(r.code AS VARCHAR), 1, 100) = substr(a.v, 1, 100)
