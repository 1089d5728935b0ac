SELECT i.unit, i.item_id, p.product_code FROM quote_items i JOIN products p ON p.unit = i.unit AND p.product_id = i.product_id
WHERE lower(p.product_code) LIKE '%pricelist%'
