WITH ip AS (
  SELECT i.*, p.product_code, p.subordinate, p.rule_family
  FROM quote_items i LEFT JOIN products p ON p.unit = i.unit AND p.product_id = i.product_id
),
fv_ranked AS (
  SELECT unit, item_id, attr_code, value,
         row_number() OVER (PARTITION BY unit, item_id, attr_code ORDER BY attr_id) AS rn
  FROM item_attributes WHERE attr_code IN ('result_minimal_price', 'result_traffic_reve')
),
fv AS (
  SELECT unit, item_id,
    max(CASE WHEN attr_code = 'result_minimal_price' THEN value END) AS "result_minimal_price",
    max(CASE WHEN attr_code = 'result_traffic_reve' THEN value END) AS "result_traffic_reve"
  FROM fv_ranked WHERE rn = 1 GROUP BY unit, item_id
),
vi AS (
  SELECT ip.unit, ip.item_id, ip.quote_id, q.created_at, q.country_code, (CASE WHEN regexp_full_match(trim(r.ndata13), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.ndata13) AS INTEGER) END) AS n,
    coalesce((CASE WHEN regexp_full_match(trim(fv.result_minimal_price), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(fv.result_minimal_price) AS DOUBLE) END), 0.0) AS minp, coalesce((CASE WHEN regexp_full_match(trim(fv.result_traffic_reve), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(fv.result_traffic_reve) AS DOUBLE) END), 0.0) AS inc
  FROM ip JOIN quotes q ON q.unit = ip.unit AND q.quote_id = ip.quote_id
  JOIN quote_results r ON r.unit = ip.unit AND r.quote_id = ip.quote_id
  LEFT JOIN fv ON fv.unit = ip.unit AND fv.item_id = ip.item_id
  WHERE ip.parent_item_id IS NULL AND ip.rule_family = 'voice'
),
vp AS (
  SELECT vi.*, (SELECT d.dict_id FROM dictionaries d
      WHERE d.unit = vi.unit AND d.name = 'voice_main_factors'
        AND (d.country_code = vi.country_code OR d.country_code = 'ALL')
        AND d.valid_from <= vi.created_at AND (d.valid_to IS NULL OR vi.created_at <= d.valid_to)
      ORDER BY CASE WHEN d.country_code = vi.country_code THEN 1 ELSE 0 END DESC, d.valid_from DESC, d.dict_id DESC
      LIMIT 1) AS fdict, (SELECT d.dict_id FROM dictionaries d
      WHERE d.unit = vi.unit AND d.name = 'com_erossion_price'
        AND (d.country_code = vi.country_code OR d.country_code = 'ALL')
        AND d.valid_from <= vi.created_at AND (d.valid_to IS NULL OR vi.created_at <= d.valid_to)
      ORDER BY CASE WHEN d.country_code = vi.country_code THEN 1 ELSE 0 END DESC, d.valid_from DESC, d.dict_id DESC
      LIMIT 1) AS edict
  FROM vi WHERE vi.n >= 1
),
vq AS (
  SELECT vp.*, (CASE WHEN regexp_full_match(trim((SELECT r.cells[list_position(d.titles, 'value')] FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
      WHERE r.unit = vp.unit AND r.dict_id = vp.fdict AND r.cells[1] = 'credibility_factor' AND list_position(d.titles, 'value') IS NOT NULL
      ORDER BY r.code LIMIT 1)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim((SELECT r.cells[list_position(d.titles, 'value')] FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
      WHERE r.unit = vp.unit AND r.dict_id = vp.fdict AND r.cells[1] = 'credibility_factor' AND list_position(d.titles, 'value') IS NOT NULL
      ORDER BY r.code LIMIT 1)) AS DOUBLE) END) AS c,
    (CASE WHEN regexp_full_match(trim((SELECT r.cells[list_position(d.titles, 'mnth')] FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
      WHERE r.unit = vp.unit AND r.dict_id = vp.fdict AND r.cells[1] = 'lenght_limit' AND list_position(d.titles, 'mnth') IS NOT NULL
      ORDER BY r.code LIMIT 1)), '[+-]?[0-9]+') THEN TRY_CAST(trim((SELECT r.cells[list_position(d.titles, 'mnth')] FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
      WHERE r.unit = vp.unit AND r.dict_id = vp.fdict AND r.cells[1] = 'lenght_limit' AND list_position(d.titles, 'mnth') IS NOT NULL
      ORDER BY r.code LIMIT 1)) AS INTEGER) END) AS lim
  FROM vp
),
traffic AS (SELECT unit, item_id, month, sum(traffic_revenue) AS t FROM (SELECT DISTINCT * FROM voice_traffic) GROUP BY unit, item_id, month),
vm AS (SELECT vq.*, m.month FROM vq CROSS JOIN LATERAL (SELECT unnest(generate_series(1, vq.n)) AS month) m),
ef AS (
  SELECT vm.unit, vm.item_id, vm.month, j.j,
    1.0 - (CASE WHEN regexp_full_match(trim((SELECT r.cells[list_position(d.titles, CAST(CAST(ceil(j.j / 12.0) AS INTEGER) AS VARCHAR) || '_year')] FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
      WHERE r.unit = vm.unit AND r.dict_id = vm.edict AND r.cells[1] = 'Voice' AND list_position(d.titles, CAST(CAST(ceil(j.j / 12.0) AS INTEGER) AS VARCHAR) || '_year') IS NOT NULL
      ORDER BY r.code LIMIT 1)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim((SELECT r.cells[list_position(d.titles, CAST(CAST(ceil(j.j / 12.0) AS INTEGER) AS VARCHAR) || '_year')] FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
      WHERE r.unit = vm.unit AND r.dict_id = vm.edict AND r.cells[1] = 'Voice' AND list_position(d.titles, CAST(CAST(ceil(j.j / 12.0) AS INTEGER) AS VARCHAR) || '_year') IS NOT NULL
      ORDER BY r.code LIMIT 1)) AS DOUBLE) END) / 12.0 AS f
  FROM vm JOIN (SELECT unnest(generate_series(2, 200)) AS j) j ON j.j <= least(vm.month, vm.lim)
),
e AS (SELECT unit, item_id, month, CASE WHEN count(j) > count(f) THEN NULL ELSE product(f) END AS e FROM ef GROUP BY unit, item_id, month),
rows AS (
  SELECT vm.unit, vm.item_id, CAST(vm.month AS INTEGER) AS month, vm.minp, vm.inc, vm.c, vm.lim, vm.edict,
    coalesce(t.t, 0.0) AS traffic, CASE WHEN e.month IS NULL THEN 1.0 ELSE e.e END AS e
  FROM vm LEFT JOIN traffic t ON t.unit = vm.unit AND t.item_id = vm.item_id AND t.month = vm.month
  LEFT JOIN e ON e.unit = vm.unit AND e.item_id = vm.item_id AND e.month = vm.month
),
forecast AS (
  SELECT unit, item_id, month,
    CASE WHEN c IS NULL OR lim IS NULL OR edict IS NULL THEN NULL
         WHEN month <= lim THEN greatest(0.0, minp + greatest(0.0, (traffic + inc - minp) * c * e))
         ELSE greatest(0.0, minp) END AS revenue
  FROM rows
)
SELECT unit, item_id, month, revenue FROM forecast
