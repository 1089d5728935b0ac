SELECT d.unit, d.dict_id, d.name, d.country_code, d.valid_from, d.valid_to, r.code, r.cells[1] AS row_key,
  CAST(o.ordinal AS INTEGER) AS ordinal, d.titles[o.ordinal] AS title, r.cells[o.ordinal] AS value
FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
CROSS JOIN LATERAL (SELECT unnest(generate_series(2, len(d.titles))) AS ordinal) o
