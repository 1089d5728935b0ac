SELECT unit, user_id, CASE upper(trim(user_unit)) WHEN 'IS' THEN 'EUR' WHEN 'SK' THEN 'EUR' WHEN 'RO' THEN 'EUR'
  WHEN 'PL' THEN 'PLN' WHEN 'HU' THEN 'HUF' WHEN 'CZ' THEN 'CZK' END AS currency FROM salespeople
