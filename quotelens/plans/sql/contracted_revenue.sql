WITH ip AS (
  SELECT i.*, p.product_code, p.subordinate, p.rule_family
  FROM quote_items i LEFT JOIN products p ON p.unit = i.unit AND p.product_id = i.product_id
),
home_lob AS (SELECT DISTINCT product_code, lob FROM products WHERE unit = 'PL' AND lob IS NOT NULL),
lob_rows AS (
  SELECT ip.unit, ip.quote_id, h.lob, coalesce((CASE WHEN regexp_full_match(trim(a.value), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(a.value) AS DOUBLE) END), 0.0) AS amount
  FROM ip JOIN home_lob h ON h.product_code = ip.product_code
          JOIN item_attributes a ON a.unit = ip.unit AND a.item_id = ip.item_id AND a.attr_code = 'result_reve'
  WHERE ip.counted = 'T' AND ip.subordinate = 'N'
),
lob_revenue AS (SELECT unit, quote_id, lob, sum(amount) AS lob_val FROM lob_rows GROUP BY unit, quote_id, lob),
rate_version AS (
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
accepted AS (
  SELECT q.unit, q.family_no, q.quote_id, min(h.changed_at) AS accepted_at
  FROM quotes q JOIN status_history h ON h.unit = q.unit AND h.family_no = q.family_no AND h.version = q.version AND h.status_id = 5
  WHERE q.status_id = 5 GROUP BY ALL
),
contract AS (
  SELECT a.*, (CASE WHEN regexp_full_match(trim(r.ndata13), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.ndata13) AS DOUBLE) END) AS months
  FROM (SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY unit, family_no ORDER BY accepted_at DESC, quote_id DESC) = 1) a
  JOIN quote_results r ON r.unit = a.unit AND r.quote_id = a.quote_id
),
running AS (
  SELECT unit, quote_id, CAST(unnest(generate_series(date_trunc('month', accepted_at), date_trunc('month', accepted_at) + to_months(CAST(months AS INT) - 1), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM contract WHERE months >= 1 AND months = floor(months)
)
SELECT c.unit, c.month, l.lob, count(*) AS contracts, sum(l.lob_val * x.rate) AS revenue
FROM running c JOIN lob_revenue l ON l.unit = c.unit AND l.quote_id = c.quote_id
JOIN rates x ON x.unit = c.unit AND x.quote_id = c.quote_id
GROUP BY 1, 2, 3
