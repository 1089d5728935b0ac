WITH home_lob AS (SELECT DISTINCT product_code, lob FROM products WHERE unit = 'PL' AND lob IS NOT NULL)
SELECT i.unit, i.item_id, p.product_code, h.lob FROM quote_items i
JOIN products p ON p.unit = i.unit AND p.product_id = i.product_id
JOIN home_lob h ON h.product_code = p.product_code
