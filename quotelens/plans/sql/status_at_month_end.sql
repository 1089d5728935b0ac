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
months AS (
  SELECT CAST(unnest(generate_series((SELECT date_trunc('month', min(changed_at)) FROM status_history),
                                     (SELECT date_trunc('month', max(changed_at)) FROM status_history),
                                     INTERVAL 1 MONTH)) AS DATE) AS month
),
latest AS (
  SELECT h.unit, h.family_no, h.version, m.month, arg_max(h.status_id, (h.changed_at, h.event_id)) AS status_id
  FROM status_history h JOIN months m ON h.changed_at < m.month + INTERVAL 1 MONTH
  GROUP BY ALL
),
valued AS (
  SELECT q.unit, q.quote_id, q.family_no, q.version, t.rate *
    CASE WHEN regexp_full_match(trim(r.vdata5), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.vdata5) AS DOUBLE)
         WHEN trim(r.vdata5) = '' THEN 0.0 END AS mrc
  FROM quotes q LEFT JOIN quote_results r USING (unit, quote_id) LEFT JOIN rates t ON t.unit = q.unit AND t.quote_id = q.quote_id
)
SELECT unit, month, status_id, count(*) AS quotes, sum(mrc) AS mrc
FROM latest JOIN valued USING (unit, family_no, version)
GROUP BY ALL
