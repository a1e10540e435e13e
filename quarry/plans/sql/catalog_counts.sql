SELECT 'movies' AS table_name, COUNT(*) AS n_rows FROM movies
UNION ALL SELECT 'actors', COUNT(*) FROM actors
UNION ALL SELECT 'directors', COUNT(*) FROM directors
