SELECT q.unit, q.quote_id FROM quotes q JOIN quote_results r ON r.unit = q.unit AND r.quote_id = q.quote_id
WHERE (CASE WHEN regexp_full_match(trim(r.ndata2), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.ndata2) AS DOUBLE) WHEN trim(r.ndata2) = '' THEN 0.0 END) >= 1000 AND (CASE WHEN regexp_full_match(trim(r.ndata2), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.ndata2) AS DOUBLE) WHEN trim(r.ndata2) = '' THEN 0.0 END) <= 200000
  AND (CASE WHEN regexp_full_match(trim(r.vdata5), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.vdata5) AS DOUBLE) WHEN trim(r.vdata5) = '' THEN 0.0 END) >= 100 AND (CASE WHEN regexp_full_match(trim(r.vdata5), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.vdata5) AS DOUBLE) WHEN trim(r.vdata5) = '' THEN 0.0 END) <= 20000
