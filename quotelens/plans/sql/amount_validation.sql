SELECT unit, attr_code, count(*) AS rows,
  count(*) FILTER (WHERE value IS NOT NULL AND regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS valid,
  count(*) FILTER (WHERE value IS NOT NULL AND trim(value) = '') AS empty,
  count(*) FILTER (WHERE value IS NULL) AS "null",
  count(*) FILTER (WHERE value IS NOT NULL AND trim(value) <> '' AND NOT regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS malformed
FROM item_attributes WHERE kind = 'Currency' GROUP BY unit, attr_code
