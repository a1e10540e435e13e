WITH md AS (SELECT DISTINCT m.id AS movie_id, d.director_id FROM movies m, unnest(m.director_ids) AS d(director_id))
SELECT dr.id, dr.first_name, dr.last_name, COUNT(*) AS n_movies
FROM md JOIN directors dr ON dr.id = md.director_id
GROUP BY dr.id, dr.first_name, dr.last_name ORDER BY n_movies DESC, dr.id LIMIT 10
