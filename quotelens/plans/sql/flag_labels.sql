SELECT i.unit, i.item_id, i.quote_id,
  CASE q.costing_update WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' END AS costing_update_label,
  CASE q.change_terms WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' END AS change_label,
  CASE WHEN q.final_update = 'Y' THEN 'Yes' ELSE 'No' END AS final_label,
  CASE WHEN i.renewal = 'T' THEN '*' ELSE ' ' END AS renewal_mark
FROM quote_items i JOIN quotes q ON q.unit = i.unit AND q.quote_id = i.quote_id
