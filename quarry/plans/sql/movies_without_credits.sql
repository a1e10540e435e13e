SELECT id, name, year FROM movies WHERE id NOT IN (SELECT movie_id FROM movie_roles)
