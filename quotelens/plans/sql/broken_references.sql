SELECT s.unit, 'quotes.status_id' AS reference, count(*) AS checked, count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM quote_codes t WHERE t.unit = s.unit AND t.code_set = 'status' AND t.code_id = s.status_id)) AS missing
FROM quotes s WHERE s.status_id IS NOT NULL GROUP BY s.unit
UNION ALL
SELECT s.unit, 'status_history.status_id' AS reference, count(*) AS checked, count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM quote_codes t WHERE t.unit = s.unit AND t.code_set = 'status' AND t.code_id = s.status_id)) AS missing
FROM status_history s WHERE s.status_id IS NOT NULL GROUP BY s.unit
UNION ALL
SELECT s.unit, 'quotes.customer_type_id' AS reference, count(*) AS checked, count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM quote_codes t WHERE t.unit = s.unit AND t.code_set = 'customer_type' AND t.code_id = s.customer_type_id)) AS missing
FROM quotes s WHERE s.customer_type_id IS NOT NULL GROUP BY s.unit
UNION ALL
SELECT s.unit, 'quotes.created_by' AS reference, count(*) AS checked, count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM salespeople t WHERE t.unit = s.unit AND t.user_id = s.created_by)) AS missing
FROM quotes s WHERE s.created_by IS NOT NULL GROUP BY s.unit
UNION ALL
SELECT s.unit, 'quotes.quote_id' AS reference, count(*) AS checked, count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM quote_results t WHERE t.unit = s.unit AND t.quote_id = s.quote_id)) AS missing
FROM quotes s WHERE s.quote_id IS NOT NULL GROUP BY s.unit
UNION ALL
SELECT s.unit, 'quotes.opportunity_no' AS reference, count(*) AS checked, count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM opportunities t WHERE lower(rtrim(t.opportunity_no)) = lower(rtrim(s.opportunity_no)))) AS missing
FROM quotes s WHERE s.opportunity_no IS NOT NULL GROUP BY s.unit
UNION ALL
SELECT s.unit, 'quote_results.quote_id' AS reference, count(*) AS checked, count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM quotes t WHERE t.unit = s.unit AND t.quote_id = s.quote_id)) AS missing
FROM quote_results s WHERE s.quote_id IS NOT NULL GROUP BY s.unit
UNION ALL
SELECT s.unit, 'quote_items.quote_id' AS reference, count(*) AS checked, count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM quotes t WHERE t.unit = s.unit AND t.quote_id = s.quote_id)) AS missing
FROM quote_items s WHERE s.quote_id IS NOT NULL GROUP BY s.unit
UNION ALL
SELECT s.unit, 'status_history.version' AS reference, count(*) AS checked, count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM quotes t WHERE t.unit = s.unit AND t.family_no = s.family_no AND t.version = s.version)) AS missing
FROM status_history s WHERE s.version IS NOT NULL GROUP BY s.unit
UNION ALL
SELECT s.unit, 'quote_items.product_id' AS reference, count(*) AS checked, count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM products t WHERE t.unit = s.unit AND t.product_id = s.product_id)) AS missing
FROM quote_items s WHERE s.product_id IS NOT NULL GROUP BY s.unit
UNION ALL
SELECT s.unit, 'quote_items.parent_item_id' AS reference, count(*) AS checked, count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM quote_items t WHERE t.unit = s.unit AND t.item_id = s.parent_item_id)) AS missing
FROM quote_items s WHERE s.parent_item_id IS NOT NULL GROUP BY s.unit
UNION ALL
SELECT s.unit, 'item_attributes.item_id' AS reference, count(*) AS checked, count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM quote_items t WHERE t.unit = s.unit AND t.item_id = s.item_id)) AS missing
FROM item_attributes s WHERE s.item_id IS NOT NULL GROUP BY s.unit
UNION ALL
SELECT s.unit, 'voice_traffic.item_id' AS reference, count(*) AS checked, count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM quote_items t WHERE t.unit = s.unit AND t.item_id = s.item_id)) AS missing
FROM voice_traffic s WHERE s.item_id IS NOT NULL GROUP BY s.unit
UNION ALL
SELECT s.unit, 'dictionary_rows.dict_id' AS reference, count(*) AS checked, count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM dictionaries t WHERE t.unit = s.unit AND t.dict_id = s.dict_id)) AS missing
FROM dictionary_rows s WHERE s.dict_id IS NOT NULL GROUP BY s.unit
