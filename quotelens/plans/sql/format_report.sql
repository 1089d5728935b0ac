WITH parsed AS (
  SELECT q.unit, q.quote_id, q.created_at,
    (CASE WHEN regexp_full_match(trim(r.vdata5), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.vdata5) AS DOUBLE) END) AS mrc,
    (CASE WHEN regexp_full_match(trim(r.ndata2), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.ndata2) AS DOUBLE) END) AS capex,
    (CASE WHEN regexp_full_match(trim(r.ndata11), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.ndata11) AS DOUBLE) END) AS margin
  FROM quotes q JOIN quote_results r ON q.unit = r.unit AND q.quote_id = r.quote_id
)
SELECT unit, quote_id,
  format('{:,.2f}', round_even(mrc, 2)) AS mrc_text,
  format('{:,.0f}', round_even(capex, 0)) AS capex_text,
  CAST(CAST(round_even(margin, 0) AS DECIMAL(38, 0)) AS VARCHAR) || '%' AS margin_text,
  strftime(created_at, '%Y-%m-%d') AS created_text
FROM parsed
