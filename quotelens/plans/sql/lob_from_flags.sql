SELECT r.unit, r.dict_id, r.cells[1] AS product_code,
  CASE WHEN (CASE WHEN regexp_full_match(trim(r.cells[2]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.cells[2]) AS DOUBLE) END) = 1 THEN d.titles[2] WHEN (CASE WHEN regexp_full_match(trim(r.cells[3]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.cells[3]) AS DOUBLE) END) = 1 THEN d.titles[3] WHEN (CASE WHEN regexp_full_match(trim(r.cells[4]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.cells[4]) AS DOUBLE) END) = 1 THEN d.titles[4]
       WHEN (CASE WHEN regexp_full_match(trim(r.cells[5]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.cells[5]) AS DOUBLE) END) = 1 THEN d.titles[5] WHEN (CASE WHEN regexp_full_match(trim(r.cells[6]), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(r.cells[6]) AS DOUBLE) END) = 1 THEN d.titles[6]
       ELSE 'Service not corresponding to LOB - error in com_lobs dictionary' END AS lob
FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
WHERE d.name = 'com_lobs' AND d.valid_to IS NULL
