WITH ip AS (
  SELECT i.*, p.product_code, p.subordinate, p.rule_family
  FROM quote_items i LEFT JOIN products p ON p.unit = i.unit AND p.product_id = i.product_id
),
fv_ranked AS (
  SELECT unit, item_id, attr_code, value,
         row_number() OVER (PARTITION BY unit, item_id, attr_code ORDER BY attr_id) AS rn
  FROM item_attributes WHERE attr_code IN ('result_reve', 'user_price_result', 'result_minimal_price', 'result_sgst_price', 'RNL_prev_rev_ui', 'PT_recurring_reve_ui', 'RNL_price_change_input', 'PT_RNL_mnth_bn')
),
fv AS (
  SELECT unit, item_id,
    max(CASE WHEN attr_code = 'result_reve' THEN value END) AS "result_reve",
    max(CASE WHEN attr_code = 'user_price_result' THEN value END) AS "user_price_result",
    max(CASE WHEN attr_code = 'result_minimal_price' THEN value END) AS "result_minimal_price",
    max(CASE WHEN attr_code = 'result_sgst_price' THEN value END) AS "result_sgst_price",
    max(CASE WHEN attr_code = 'RNL_prev_rev_ui' THEN value END) AS "RNL_prev_rev_ui",
    max(CASE WHEN attr_code = 'PT_recurring_reve_ui' THEN value END) AS "PT_recurring_reve_ui",
    max(CASE WHEN attr_code = 'RNL_price_change_input' THEN value END) AS "RNL_price_change_input",
    max(CASE WHEN attr_code = 'PT_RNL_mnth_bn' THEN value END) AS "PT_RNL_mnth_bn"
  FROM fv_ranked WHERE rn = 1 GROUP BY unit, item_id
),
ri AS (
  SELECT ip.unit, ip.item_id, ip.quote_id, ip.position, ip.product_code, ip.rule_family,
         ip.rule_family = 'voice' AS is_voice, q.change_terms,
         coalesce((CASE WHEN regexp_full_match(trim(fv.result_reve), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(fv.result_reve) AS DOUBLE) END), 0.0) AS reve, coalesce((CASE WHEN regexp_full_match(trim(fv.user_price_result), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(fv.user_price_result) AS DOUBLE) END), 0.0) AS upr,
         coalesce((CASE WHEN regexp_full_match(trim(fv.result_minimal_price), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(fv.result_minimal_price) AS DOUBLE) END), 0.0) AS minp, coalesce((CASE WHEN regexp_full_match(trim(fv.RNL_prev_rev_ui), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(fv.RNL_prev_rev_ui) AS DOUBLE) END), 0.0) AS rnl_prev,
         coalesce((CASE WHEN regexp_full_match(trim(fv.PT_recurring_reve_ui), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(fv.PT_recurring_reve_ui) AS DOUBLE) END), 0.0) AS pt_prev, coalesce((CASE WHEN regexp_full_match(trim(fv.RNL_price_change_input), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(fv.RNL_price_change_input) AS DOUBLE) END), 0.0) AS manual,
         (CASE WHEN regexp_full_match(trim(fv.PT_RNL_mnth_bn), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(fv.PT_RNL_mnth_bn) AS DOUBLE) END) AS months
  FROM ip JOIN quotes q ON q.unit = ip.unit AND q.quote_id = ip.quote_id
  LEFT JOIN fv ON fv.unit = ip.unit AND fv.item_id = ip.item_id
  WHERE ip.renewal = 'T' AND ip.rule_family IN ('voice', 'standard', 'pricelist')
),
carried AS (
  SELECT a.*,
    CASE WHEN a.change_terms = 'Y' THEN 0.0 ELSE coalesce((
      SELECT b.upr FROM ri b
      WHERE b.unit = a.unit AND b.quote_id = a.quote_id AND b.is_voice
        AND (NOT a.is_voice OR b.position < a.position OR (b.position = a.position AND b.item_id <= a.item_id))
      ORDER BY b.position DESC, b.item_id DESC LIMIT 1), 0.0) END AS carried
  FROM ri a
),
terms AS (
  SELECT c.*,
    CASE WHEN c.product_code = 'nonstd_calculation' THEN (CASE WHEN abs(c.manual) / 100.0 <> 0 THEN abs(c.manual) / 100.0 END)
         ELSE (CASE WHEN (CASE WHEN c.change_terms = 'Y' THEN c.pt_prev ELSE c.rnl_prev END) > 0 THEN
           (CASE WHEN c.is_voice
                 THEN ((CASE WHEN c.change_terms = 'Y' THEN c.pt_prev ELSE c.rnl_prev END) - c.carried)
                 ELSE ((CASE WHEN c.change_terms = 'Y' THEN c.pt_prev ELSE c.rnl_prev END) - c.carried
                       - (CASE WHEN c.product_code = 'equipment' THEN c.reve ELSE c.upr END)) END)
           / (CASE WHEN c.change_terms = 'Y' THEN c.pt_prev ELSE c.rnl_prev END) END) END AS term,
    CASE WHEN c.is_voice THEN c.minp WHEN c.product_code = 'equipment' THEN c.reve ELSE c.upr END AS w
  FROM carried c
),
per_quote AS (
  SELECT q.unit, q.quote_id,
    coalesce((SELECT avg(t.term) FROM terms t WHERE t.unit = q.unit AND t.quote_id = q.quote_id), 0.0) AS price_change,
    coalesce((SELECT CAST(sum(CAST(t.w AS DECIMAL(38,6))) AS DOUBLE) FROM terms t WHERE t.unit = q.unit AND t.quote_id = q.quote_id), 0.0) AS renewal_revenue,
    (SELECT CAST(sum(CAST(t.months AS DECIMAL(38,6)) * CAST(t.w AS DECIMAL(38,6))) AS DOUBLE) FROM terms t
      WHERE t.unit = q.unit AND t.quote_id = q.quote_id AND t.months IS NOT NULL) AS weighted_months
  FROM quotes q
),
renewal AS (
  SELECT unit, quote_id, price_change, renewal_revenue,
    CAST(CASE WHEN price_change > 0 THEN coalesce(ceil(weighted_months / price_change), 0) ELSE 0 END AS BIGINT) AS months
  FROM per_quote
),
banded_version AS (
  SELECT q.unit, q.quote_id, q.costing_update, r.price_change, r.renewal_revenue, r.months,
    (SELECT d.dict_id FROM dictionaries d
      WHERE d.unit = q.unit AND d.name = CASE WHEN q.unit = 'IS' THEN 'com_decision_loa_rnw_IS' ELSE 'com_decision_loa_rnw' END
        AND (d.country_code = q.country_code OR d.country_code = 'ALL')
        AND d.valid_from <= q.created_at AND (d.valid_to IS NULL OR q.created_at <= d.valid_to)
      ORDER BY CASE WHEN d.country_code = q.country_code THEN 1 ELSE 0 END DESC, d.valid_from DESC, d.dict_id DESC
      LIMIT 1) AS tdict,
    (SELECT d.dict_id FROM dictionaries d
      WHERE d.unit = q.unit AND d.name = 'com_decision_parameters_decisions'
        AND (d.country_code = q.country_code OR d.country_code = 'ALL')
        AND d.valid_from <= q.created_at AND (d.valid_to IS NULL OR q.created_at <= d.valid_to)
      ORDER BY CASE WHEN d.country_code = q.country_code THEN 1 ELSE 0 END DESC, d.valid_from DESC, d.dict_id DESC
      LIMIT 1) AS ddict
  FROM quotes q JOIN renewal r ON r.unit = q.unit AND r.quote_id = q.quote_id
),
bounds AS (
  SELECT d.unit, d.dict_id, substr(t, instr(t, '_') + 1) AS bound
  FROM dictionaries d, unnest(d.titles) AS u(t)
  WHERE starts_with(t, 'LoA') AND instr(t, '_') > 0
),
bands AS (
  SELECT b.*,
    coalesce(
      (SELECT x.bound FROM bounds x WHERE x.unit = b.unit AND x.dict_id = b.tdict
         AND regexp_full_match(trim(x.bound), '[+-]?[0-9]+') AND CAST(trim(x.bound) AS BIGINT) >= b.months
       ORDER BY CAST(trim(x.bound) AS BIGINT) LIMIT 1),
      (SELECT 'INFTY' FROM bounds x WHERE x.unit = b.unit AND x.dict_id = b.tdict AND x.bound = 'INFTY' LIMIT 1)) AS band
  FROM banded_version b
),
thresholds AS (
  SELECT b.*,
    (CASE WHEN regexp_full_match(trim((SELECT r.cells[list_position(d.titles, 'LoA0_' || b.band)] FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
      WHERE r.unit = b.unit AND r.dict_id = b.tdict AND r.cells[1] = 'business_case_level' AND list_position(d.titles, 'LoA0_' || b.band) IS NOT NULL
      ORDER BY r.code LIMIT 1)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim((SELECT r.cells[list_position(d.titles, 'LoA0_' || b.band)] FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
      WHERE r.unit = b.unit AND r.dict_id = b.tdict AND r.cells[1] = 'business_case_level' AND list_position(d.titles, 'LoA0_' || b.band) IS NOT NULL
      ORDER BY r.code LIMIT 1)) AS DOUBLE) END) AS t0,
    (CASE WHEN regexp_full_match(trim((SELECT r.cells[list_position(d.titles, 'LoA1_' || b.band)] FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
      WHERE r.unit = b.unit AND r.dict_id = b.tdict AND r.cells[1] = 'business_case_level' AND list_position(d.titles, 'LoA1_' || b.band) IS NOT NULL
      ORDER BY r.code LIMIT 1)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim((SELECT r.cells[list_position(d.titles, 'LoA1_' || b.band)] FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
      WHERE r.unit = b.unit AND r.dict_id = b.tdict AND r.cells[1] = 'business_case_level' AND list_position(d.titles, 'LoA1_' || b.band) IS NOT NULL
      ORDER BY r.code LIMIT 1)) AS DOUBLE) END) AS t1,
    (CASE WHEN regexp_full_match(trim((SELECT r.cells[list_position(d.titles, 'LoA2_' || b.band)] FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
      WHERE r.unit = b.unit AND r.dict_id = b.tdict AND r.cells[1] = 'business_case_level' AND list_position(d.titles, 'LoA2_' || b.band) IS NOT NULL
      ORDER BY r.code LIMIT 1)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim((SELECT r.cells[list_position(d.titles, 'LoA2_' || b.band)] FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
      WHERE r.unit = b.unit AND r.dict_id = b.tdict AND r.cells[1] = 'business_case_level' AND list_position(d.titles, 'LoA2_' || b.band) IS NOT NULL
      ORDER BY r.code LIMIT 1)) AS DOUBLE) END) AS t2,
    (CASE WHEN regexp_full_match(trim((SELECT r.cells[list_position(d.titles, 'LoA3_' || b.band)] FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
      WHERE r.unit = b.unit AND r.dict_id = b.tdict AND r.cells[1] = 'business_case_level' AND list_position(d.titles, 'LoA3_' || b.band) IS NOT NULL
      ORDER BY r.code LIMIT 1)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim((SELECT r.cells[list_position(d.titles, 'LoA3_' || b.band)] FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
      WHERE r.unit = b.unit AND r.dict_id = b.tdict AND r.cells[1] = 'business_case_level' AND list_position(d.titles, 'LoA3_' || b.band) IS NOT NULL
      ORDER BY r.code LIMIT 1)) AS DOUBLE) END) AS t3,
    (CASE WHEN regexp_full_match(trim((SELECT r.cells[list_position(d.titles, 'Limit')] FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
      WHERE r.unit = b.unit AND r.dict_id = b.tdict AND r.cells[1] = 'business_case_level' AND list_position(d.titles, 'Limit') IS NOT NULL
      ORDER BY r.code LIMIT 1)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim((SELECT r.cells[list_position(d.titles, 'Limit')] FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
      WHERE r.unit = b.unit AND r.dict_id = b.tdict AND r.cells[1] = 'business_case_level' AND list_position(d.titles, 'Limit') IS NOT NULL
      ORDER BY r.code LIMIT 1)) AS DOUBLE) END) AS lim
  FROM bands b
),
levels AS (
  SELECT t.*,
    CASE WHEN t.costing_update = 'Y' THEN NULL
         WHEN t.band IS NULL OR t.t0 IS NULL OR t.t1 IS NULL OR t.t2 IS NULL OR t.t3 IS NULL OR t.lim IS NULL THEN NULL
         WHEN t.renewal_revenue <= t.lim AND t.lim <> 0 THEN 'LoA0'
         WHEN t.t0 <= t.t1 AND t.price_change <= t.t0 THEN 'LoA0'
         WHEN t.t1 <= t.t2 AND t.t0 < t.price_change AND t.price_change <= t.t1 THEN CASE WHEN t.unit = 'IS' THEN 'LoA1' ELSE 'LoA2' END
         WHEN t.t2 <= t.t3 AND t.t1 < t.price_change AND t.price_change <= t.t2 THEN 'LoA2'
         WHEN t.t2 < t.price_change AND t.price_change <= t.t3 THEN 'LoA3'
         ELSE 'LoA4' END AS level
  FROM thresholds t
),
decisions AS (
  SELECT l.*,
    CASE WHEN l.costing_update = 'Y' THEN '0' ELSE (SELECT r.cells[list_position(d.titles, 'dec_code')] FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
      WHERE r.unit = l.unit AND r.dict_id = l.ddict AND r.cells[1] = l.level AND list_position(d.titles, 'dec_code') IS NOT NULL
      ORDER BY r.code LIMIT 1) END AS code
  FROM levels l
)
SELECT unit, quote_id, level, code FROM decisions
