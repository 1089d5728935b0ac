SELECT a.unit, a.attr_id, a.item_id, i.quote_id, p.product_code, a.attr_code, a.value
FROM item_attributes a JOIN quote_items i ON i.unit = a.unit AND i.item_id = a.item_id
JOIN quotes q ON q.unit = i.unit AND q.quote_id = i.quote_id
JOIN products p ON p.unit = i.unit AND p.product_id = i.product_id
