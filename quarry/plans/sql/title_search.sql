SELECT * FROM movies WHERE contains(strip_accents(lower(name)), strip_accents(lower('lenbida')))
