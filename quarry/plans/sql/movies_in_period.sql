SELECT 1990 AS start_year, 2000 AS end_year, COUNT(*) AS n_movies FROM movies WHERE year >= 1990 AND year < 2000
