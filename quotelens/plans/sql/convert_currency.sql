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
)
SELECT q.unit, q.quote_id, x.rate, (CASE WHEN regexp_full_match(trim(r.ndata2), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.ndata2) AS DOUBLE) WHEN trim(r.ndata2) = '' THEN 0.0 END) * x.rate AS tot_capex, (CASE WHEN regexp_full_match(trim(r.vdata5), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.vdata5) AS DOUBLE) WHEN trim(r.vdata5) = '' THEN 0.0 END) * x.rate AS tot_mon_recur_reve,
  (CASE WHEN regexp_full_match(trim(r.ndata10), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.ndata10) AS DOUBLE) WHEN trim(r.ndata10) = '' THEN 0.0 END) * x.rate AS npv, (CASE WHEN regexp_full_match(trim(r.ndata11), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.ndata11) AS DOUBLE) WHEN trim(r.ndata11) = '' THEN 0.0 END) AS gross_margin, (CASE WHEN regexp_full_match(trim(r.ndata13), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.ndata13) AS INTEGER) END) AS contract_period
FROM quotes q JOIN quote_results r ON r.unit = q.unit AND r.quote_id = q.quote_id
JOIN rates x ON x.unit = q.unit AND x.quote_id = q.quote_id
