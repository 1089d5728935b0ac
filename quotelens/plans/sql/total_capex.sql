WITH ic AS (
  SELECT i.unit, i.quote_id, sum(coalesce((CASE WHEN regexp_full_match(trim(a.value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(a.value) AS DOUBLE) END), 0.0)) AS item_capex FROM quote_items i
  JOIN item_attributes a ON a.unit = i.unit AND a.item_id = i.item_id AND a.attr_code = 'result_capex'
  WHERE i.counted = 'T' GROUP BY i.unit, i.quote_id
)
SELECT q.unit, q.quote_id, coalesce(ic.item_capex, 0.0) + coalesce((CASE WHEN regexp_full_match(trim(r.ndata2), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.ndata2) AS DOUBLE) END), 0.0) AS total_capex
FROM quotes q LEFT JOIN ic ON ic.unit = q.unit AND ic.quote_id = q.quote_id
LEFT JOIN quote_results r ON r.unit = q.unit AND r.quote_id = q.quote_id
