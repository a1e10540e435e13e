SELECT COUNT(*) AS n_movies FROM (
  SELECT m.id FROM movies m, unnest(m.director_ids) AS d(director_id)
  GROUP BY m.id HAVING COUNT(DISTINCT director_id) > 1)
