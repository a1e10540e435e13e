SELECT year, COUNT(id) AS n_movies FROM movies GROUP BY year ORDER BY n_movies DESC, year ASC NULLS FIRST LIMIT 3
