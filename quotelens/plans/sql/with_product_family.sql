SELECT i.unit, i.item_id, p.rule_family AS family FROM quote_items i
LEFT JOIN products p ON p.unit = i.unit AND p.product_id = i.product_id
