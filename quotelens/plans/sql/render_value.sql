WITH rate_version AS (
  SELECT q.unit, q.quote_id,
    (SELECT d.dict_id FROM dictionaries d
      WHERE d.unit = 'PL' AND d.name = 'com_exchange_rates'
        AND d.valid_from <= q.created_at AND (d.valid_to IS NULL OR q.created_at <= d.valid_to)
      ORDER BY d.valid_from DESC, d.dict_id DESC LIMIT 1) AS dict_id
  FROM quotes q
),
rate_row AS (
  SELECT v.unit, v.quote_id, v.dict_id,
    (SELECT r.cells FROM dictionary_rows r
      WHERE r.unit = 'PL' AND r.dict_id = v.dict_id AND r.cells[1] = 'EUR'
      ORDER BY r.code LIMIT 1) AS cells,
    (SELECT d.titles FROM dictionaries d WHERE d.unit = 'PL' AND d.dict_id = v.dict_id) AS titles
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
a AS (
  SELECT a.unit, a.attr_id, a.kind, q.quote_id, q.created_at, q.country_code,
    CASE WHEN a.mode = 'DUAL' THEN a.dual_value ELSE a.value END AS v,
    CASE WHEN a.mode = 'DUAL' THEN a.dual_dict_name ELSE a.dict_name END AS d
  FROM item_attributes a JOIN quote_items i ON i.unit = a.unit AND i.item_id = a.item_id
  JOIN quotes q ON q.unit = i.unit AND q.quote_id = i.quote_id
),
dict_rows AS (
  SELECT a.unit, a.attr_id, dv.dict_id,
    CASE WHEN a.v IS NULL THEN NULL ELSE (SELECT r.cells[1] FROM dictionary_rows r WHERE r.unit = a.unit AND r.dict_id = dv.dict_id
      AND CAST(r.code AS VARCHAR) = a.v LIMIT 1) END AS value
  FROM a LEFT JOIN dictionaries dv ON dv.unit = a.unit AND dv.name = a.d
    AND (dv.country_code = a.country_code OR dv.country_code = 'ALL')
    AND dv.valid_from <= a.created_at AND (dv.valid_to IS NULL OR a.created_at <= dv.valid_to)
  WHERE a.kind = 'Dictionary'
)
SELECT unit, attr_id, dict_id, value FROM dict_rows
UNION ALL
SELECT a.unit, a.attr_id, CAST(NULL AS BIGINT) AS dict_id,
  CASE WHEN a.v IS NULL THEN NULL
       WHEN a.kind = 'Currency' THEN
         CASE WHEN (CASE WHEN regexp_full_match(trim(a.v), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(a.v) AS DOUBLE) END) IS NOT NULL THEN CAST(CAST(round_even((CASE WHEN regexp_full_match(trim(a.v), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(a.v) AS DOUBLE) END) * x.rate, 2) AS DECIMAL(38,2)) AS VARCHAR)
              ELSE 'Wrong currency value :' || a.v || '!' END
       ELSE a.v END AS value
FROM a JOIN rates x ON x.unit = a.unit AND x.quote_id = a.quote_id
WHERE a.kind IS DISTINCT FROM 'Dictionary'
