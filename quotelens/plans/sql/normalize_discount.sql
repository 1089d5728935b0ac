SELECT unit, quote_id,
  CASE WHEN ends_with(trim(vdata11), '%') AND regexp_full_match(substr(trim(vdata11), 1, length(trim(vdata11)) - 1), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN CAST(substr(trim(vdata11), 1, length(trim(vdata11)) - 1) AS DOUBLE) / 100.0
       WHEN regexp_full_match(trim(vdata11), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(vdata11) AS DOUBLE)
       WHEN trim(vdata11) = '-' THEN 0.0 END AS discount
FROM quote_results
