SELECT unit, user_id, last_name || ' ' || first_name AS name FROM salespeople
