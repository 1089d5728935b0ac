SELECT DISTINCT lob AS value, 'LOB - ' || lob AS label FROM products WHERE unit = 'PL' AND lob IS NOT NULL
UNION ALL SELECT '0' AS value, 'None' AS label
