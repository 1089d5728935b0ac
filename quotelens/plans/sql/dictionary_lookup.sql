WITH v AS (SELECT q.unit, q.quote_id, (SELECT d.dict_id FROM dictionaries d
      WHERE d.unit = q.unit AND d.name = 'voice_main_factors'
        AND (d.country_code = q.country_code OR d.country_code = 'ALL')
        AND d.valid_from <= q.created_at AND (d.valid_to IS NULL OR q.created_at <= d.valid_to)
      ORDER BY CASE WHEN d.country_code = q.country_code THEN 1 ELSE 0 END DESC, d.valid_from DESC, d.dict_id DESC
      LIMIT 1) AS dict_id FROM quotes q)
SELECT v.unit, v.quote_id, (SELECT r.cells[list_position(d.titles, 'value')] FROM dictionary_rows r JOIN dictionaries d ON d.unit = r.unit AND d.dict_id = r.dict_id
      WHERE r.unit = v.unit AND r.dict_id = v.dict_id AND r.cells[1] = 'credibility_factor' AND list_position(d.titles, 'value') IS NOT NULL
      ORDER BY r.code LIMIT 1) AS value FROM v
