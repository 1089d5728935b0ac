WITH v AS (
  SELECT unit, dict_id, valid_from, valid_to + INTERVAL 1 MICROSECOND AS end_excl
  FROM dictionaries WHERE name = 'com_exchange_rates'
),
bounds AS (
  SELECT DISTINCT unit, b FROM (
    SELECT unit, valid_from AS b FROM v
    UNION ALL SELECT unit, end_excl AS b FROM v WHERE end_excl IS NOT NULL)
),
pieces AS (
  SELECT unit, b AS p_from, lead(b) OVER (PARTITION BY unit ORDER BY b) AS p_to FROM bounds
),
ranked AS (
  SELECT p.unit, p.p_from, p.p_to, v.dict_id,
    row_number() OVER (PARTITION BY p.unit, p.p_from ORDER BY v.valid_from DESC, v.dict_id DESC) AS rn
  FROM pieces p JOIN v ON p.unit = v.unit
  WHERE v.valid_from <= p.p_from
    AND (v.end_excl IS NULL OR (p.p_to IS NOT NULL AND v.end_excl >= p.p_to))
),
won AS (SELECT unit, p_from, p_to, dict_id FROM ranked WHERE rn = 1),
flagged AS (
  SELECT *, CASE WHEN lag(dict_id) OVER w = dict_id AND lag(p_to) OVER w = p_from THEN 0 ELSE 1 END AS is_new
  FROM won WINDOW w AS (PARTITION BY unit ORDER BY p_from)
),
islands AS (
  SELECT *, sum(is_new) OVER (PARTITION BY unit ORDER BY p_from ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM flagged
)
SELECT unit, min(p_from) AS span_from,
  CASE WHEN count(*) FILTER (WHERE p_to IS NULL) > 0 THEN NULL ELSE max(p_to) END AS span_to,
  dict_id
FROM islands GROUP BY unit, island, dict_id
