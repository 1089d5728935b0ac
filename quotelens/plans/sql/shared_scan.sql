SELECT product_id, product_code, name, subordinate, lob, rule_family FROM products WHERE unit = 'PL'
