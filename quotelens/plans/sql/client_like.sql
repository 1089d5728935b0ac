SELECT unit, quote_id, customer_name FROM quotes WHERE lower(customer_name) LIKE '%sp%'
