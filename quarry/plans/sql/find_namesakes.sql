SELECT id, first_name, last_name, gender FROM actors
WHERE strip_accents(lower(first_name)) = strip_accents(lower('Bipa')) AND strip_accents(lower(last_name)) = strip_accents(lower('Bemarle'))
