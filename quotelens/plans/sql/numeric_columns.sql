SELECT unit, quote_id, (CASE WHEN regexp_full_match(trim(ndata2), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(ndata2) AS DOUBLE) WHEN trim(ndata2) = '' THEN 0.0 END) AS ndata2, (CASE WHEN regexp_full_match(trim(vdata5), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(vdata5) AS DOUBLE) WHEN trim(vdata5) = '' THEN 0.0 END) AS vdata5,
  coalesce((CASE WHEN regexp_full_match(trim(vdata25), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(vdata25) AS DOUBLE) WHEN trim(vdata25) = '' THEN 0.0 END), 0.0) AS vdata25, coalesce((CASE WHEN regexp_full_match(trim(vdata26), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(vdata26) AS DOUBLE) WHEN trim(vdata26) = '' THEN 0.0 END), 0.0) AS vdata26,
  (CASE WHEN regexp_full_match(trim(ndata13), '[+-]?[0-9]+') THEN TRY_CAST(trim(ndata13) AS INTEGER) END) AS ndata13, (CASE WHEN regexp_full_match(trim(vdata2), '[+-]?[0-9]+') THEN TRY_CAST(trim(vdata2) AS INTEGER) END) AS vdata2
FROM quote_results
