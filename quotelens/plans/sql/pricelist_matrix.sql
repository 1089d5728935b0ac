WITH rate_version AS (
  SELECT q.unit, q.quote_id,
    (SELECT d.dict_id FROM dictionaries d
      WHERE d.unit = q.unit AND d.name = 'com_exchange_rates'
        AND d.valid_from <= q.created_at AND (d.valid_to IS NULL OR q.created_at <= d.valid_to)
      ORDER BY d.valid_from DESC, d.dict_id DESC LIMIT 1) AS dict_id
  FROM quotes q
),
rate_row AS (
  SELECT v.unit, v.quote_id, v.dict_id,
    (SELECT r.cells FROM dictionary_rows r
      WHERE r.unit = v.unit AND r.dict_id = v.dict_id AND r.cells[1] = 'EUR'
      ORDER BY r.code LIMIT 1) AS cells,
    (SELECT d.titles FROM dictionaries d WHERE d.unit = v.unit AND d.dict_id = v.dict_id) AS titles
  FROM rate_version v
),
rate_cell AS (
  SELECT unit, quote_id, dict_id, cells, list_position(titles, unit) AS pos,
         CASE WHEN list_position(titles, unit) IS NOT NULL THEN cells[list_position(titles, unit)] END AS cell
  FROM rate_row
),
rates AS (
  SELECT unit, quote_id,
    CASE WHEN dict_id IS NULL OR cells IS NULL THEN NULL
         WHEN pos IS NULL THEN 0.0
         WHEN cell IS NULL THEN 0.0
         WHEN regexp_full_match(trim(cell), '[+-]?[0-9]+(\.[0-9]+)?') AND CAST(trim(cell) AS DOUBLE) <> 0
           THEN 1.0 / CAST(trim(cell) AS DOUBLE)
         ELSE NULL END AS rate
  FROM rate_cell
),
flag AS (
  SELECT r.cells[1] AS product_code, d.valid_from, d.dict_id, r.code, CASE
      WHEN (CASE WHEN regexp_full_match(trim(r.cells[2]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.cells[2]) AS DOUBLE) END) = 1 THEN d.titles[2]
      WHEN (CASE WHEN regexp_full_match(trim(r.cells[3]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.cells[3]) AS DOUBLE) END) = 1 THEN d.titles[3]
      WHEN (CASE WHEN regexp_full_match(trim(r.cells[4]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.cells[4]) AS DOUBLE) END) = 1 THEN d.titles[4]
      WHEN (CASE WHEN regexp_full_match(trim(r.cells[5]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.cells[5]) AS DOUBLE) END) = 1 THEN d.titles[5]
      WHEN (CASE WHEN regexp_full_match(trim(r.cells[6]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.cells[6]) AS DOUBLE) END) = 1 THEN d.titles[6]
      ELSE 'Service not corresponding to LOB - error in com_lobs dictionary' END AS lob
  FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
  WHERE d.unit = 'PL' AND d.name = 'com_lobs' AND d.valid_to IS NULL
  QUALIFY row_number() OVER (PARTITION BY r.cells[1] ORDER BY d.valid_from DESC, d.dict_id DESC, r.code) = 1
),
item AS (
  SELECT i.unit, i.quote_id, i.item_id, p.product_code, g.lob, q.created_at, q.country_code, x.rate
  FROM quote_items i JOIN products p ON p.unit = i.unit AND p.product_id = i.product_id AND lower(p.product_code) LIKE '%pricelist%'
  JOIN flag g ON g.product_code = p.product_code
  JOIN quotes q ON q.unit = i.unit AND q.quote_id = i.quote_id
  JOIN quote_results r ON r.unit = q.unit AND r.quote_id = q.quote_id
  JOIN quote_codes s ON s.unit = q.unit AND s.code_set = 'status' AND s.code_id = q.status_id
  JOIN quote_codes c ON c.unit = q.unit AND c.code_set = 'customer_type' AND c.code_id = q.customer_type_id
  JOIN salespeople u ON u.unit = q.unit AND u.user_id = q.created_by
  JOIN rates x ON x.unit = q.unit AND x.quote_id = q.quote_id
),
attribute AS (
  SELECT unit, item_id, attr_code, kind, CASE WHEN mode = 'DUAL' THEN dual_value ELSE value END AS v,
    CASE WHEN mode = 'DUAL' THEN dual_dict_name ELSE dict_name END AS dict
  FROM item_attributes QUALIFY row_number() OVER (PARTITION BY unit, item_id, attr_code ORDER BY attr_id) = 1
),
version AS (
  SELECT i.unit, i.item_id, a.attr_code, d.dict_id
  FROM item i JOIN attribute a ON a.unit = i.unit AND a.item_id = i.item_id AND a.kind = 'Dictionary'
  JOIN dictionaries d ON d.unit = i.unit AND d.name = a.dict AND d.country_code IN ('ALL', i.country_code)
    AND d.valid_from <= i.created_at AND (d.valid_to IS NULL OR i.created_at <= d.valid_to)
  QUALIFY row_number() OVER (PARTITION BY i.unit, i.item_id, a.attr_code
    ORDER BY d.country_code = 'ALL', d.valid_from DESC, d.dict_id DESC) = 1
),
label AS (
  SELECT unit, dict_id, left(CAST(code AS VARCHAR), 100) AS code, cells[1] AS label
  FROM dictionary_rows QUALIFY row_number() OVER (PARTITION BY unit, dict_id, code ORDER BY row_id) = 1
),
f AS (
  SELECT i.*, a.attr_code, (CASE WHEN regexp_full_match(trim(a.v), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(a.v) AS DOUBLE) END) * i.rate AS amount, CASE WHEN a.kind = 'Dictionary' THEN l.label ELSE a.v END AS shown
  FROM item i LEFT JOIN attribute a ON a.unit = i.unit AND a.item_id = i.item_id
  LEFT JOIN version v ON v.unit = i.unit AND v.item_id = i.item_id AND v.attr_code = a.attr_code
  LEFT JOIN label l ON l.unit = i.unit AND l.dict_id = v.dict_id AND l.code = left(a.v, 100)
)
SELECT f.unit, f.quote_id, f.item_id, f.product_code, f.lob,
  max(f.shown) FILTER (WHERE f.attr_code = 'country_ui') AS local_price_list,
  max(f.shown) FILTER (WHERE f.attr_code = 'location_city_b_ui') AS city,
  max(f.shown) FILTER (WHERE f.attr_code = 'speed_ui') AS bandwidth,
  max(f.amount) FILTER (WHERE f.attr_code = 'result_sgst_price') AS suggested_mrc,
  max(f.amount) FILTER (WHERE f.attr_code = 'recurring_reve_ui') AS final_mrc,
  max(f.shown) FILTER (WHERE f.attr_code = 'result_mrc_discount') AS mrc_discount,
  max(f.shown) FILTER (WHERE f.attr_code = 'result_decision_mkt') AS mrc_decision,
  max(f.amount) FILTER (WHERE f.attr_code = 'nrc_sgst_result') AS suggested_nrc,
  max(f.amount) FILTER (WHERE f.attr_code = 'nrc_ui') AS final_nrc,
  max(f.shown) FILTER (WHERE f.attr_code = 'result_nrc_discount') AS nrc_discount,
  max(f.shown) FILTER (WHERE f.attr_code = 'result_decision_nrc') AS nrc_decision,
  max(f.amount) FILTER (WHERE f.attr_code = 'RNL_prev_rev_result') AS previous_mrc
FROM f GROUP BY 1, 2, 3, 4, 5
