SELECT DISTINCT (CASE WHEN regexp_full_match(trim(ndata13), '[+-]?[0-9]+') THEN TRY_CAST(trim(ndata13) AS INTEGER) END) AS months, ndata13 AS raw FROM quote_results WHERE unit = 'PL' AND ndata13 IS NOT NULL
UNION SELECT CAST(NULL AS INTEGER) AS months, 'All' AS raw
