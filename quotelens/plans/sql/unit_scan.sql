SELECT quote_id, unit, family_no, version, created_at FROM quotes WHERE unit IN ('PL', 'HU')
