SELECT unit, quote_id, 'https://quotes.example.com/calculation' || '-' || CAST(family_no AS VARCHAR) || '-' || version AS link FROM quotes
