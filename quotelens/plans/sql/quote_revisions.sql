WITH discounts AS (
SELECT unit, quote_id,
  CASE WHEN ends_with(trim(vdata11), '%') AND regexp_full_match(substr(trim(vdata11), 1, length(trim(vdata11)) - 1), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN CAST(substr(trim(vdata11), 1, length(trim(vdata11)) - 1) AS DOUBLE) / 100.0
       WHEN regexp_full_match(trim(vdata11), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(vdata11) AS DOUBLE)
       WHEN trim(vdata11) = '-' THEN 0.0 END AS discount
FROM quote_results
),
measures AS (
  SELECT unit, quote_id, CASE WHEN regexp_full_match(trim(vdata5), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(vdata5) AS DOUBLE)
      WHEN trim(vdata5) = '' THEN 0.0 END AS mrc,
    CASE WHEN regexp_full_match(trim(ndata12), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(ndata12) AS DOUBLE)
      WHEN trim(ndata12) = '' THEN 0.0 END AS nrc,
    CASE WHEN regexp_full_match(trim(ndata2), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(ndata2) AS DOUBLE)
      WHEN trim(ndata2) = '' THEN 0.0 END AS capex,
    CASE WHEN regexp_full_match(trim(ndata13), '[+-]?[0-9]+') THEN TRY_CAST(trim(ndata13) AS INTEGER) END AS months,
    discount
  FROM quote_results JOIN discounts USING (unit, quote_id)
),
pairs AS (
  SELECT unit, quote_id, lag(quote_id) OVER (PARTITION BY unit, family_no ORDER BY
    CASE WHEN regexp_full_match(version, '[0-9]+') THEN CAST(version AS HUGEINT) ELSE 0 END, quote_id) AS previous_quote_id
  FROM quotes
),
counts AS (
  SELECT i.unit, i.quote_id, p.product_code, count(*) AS n
  FROM quote_items i JOIN products p USING (unit, product_id) WHERE i.counted = 'T' GROUP BY ALL
),
codes AS (
  SELECT DISTINCT p.unit, p.quote_id, p.previous_quote_id, c.product_code
  FROM pairs p JOIN counts c ON c.unit = p.unit AND c.quote_id IN (p.quote_id, p.previous_quote_id)
  WHERE p.previous_quote_id IS NOT NULL
),
items AS (
  SELECT k.unit, k.quote_id, sum(greatest(coalesce(a.n, 0) - coalesce(b.n, 0), 0)) AS items_added,
    sum(greatest(coalesce(b.n, 0) - coalesce(a.n, 0), 0)) AS items_removed
  FROM codes k
  LEFT JOIN counts a ON a.unit = k.unit AND a.quote_id = k.quote_id AND a.product_code = k.product_code
  LEFT JOIN counts b ON b.unit = k.unit AND b.quote_id = k.previous_quote_id AND b.product_code = k.product_code
  GROUP BY ALL
)
SELECT p.unit, p.quote_id, p.previous_quote_id, a.mrc - b.mrc AS mrc_change, a.nrc - b.nrc AS nrc_change,
  a.capex - b.capex AS capex_change, a.months - b.months AS months_change, a.discount - b.discount AS discount_change,
  coalesce(i.items_added, 0) AS items_added, coalesce(i.items_removed, 0) AS items_removed
FROM pairs p
LEFT JOIN measures a ON a.unit = p.unit AND a.quote_id = p.quote_id
LEFT JOIN measures b ON b.unit = p.unit AND b.quote_id = p.previous_quote_id
LEFT JOIN items i ON i.unit = p.unit AND i.quote_id = p.quote_id
WHERE p.previous_quote_id IS NOT NULL
