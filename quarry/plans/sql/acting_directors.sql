WITH directed AS (
    SELECT DISTINCT id AS movie_id, unnest(director_ids) AS director_id FROM movies
)
SELECT d.director_id, a.id AS actor_id, count(DISTINCT d.movie_id) AS n_acted,
       (SELECT count(*) FROM directed o WHERE o.director_id = d.director_id) AS n_directed
FROM directed d
JOIN directors p ON p.id = d.director_id
JOIN movie_roles r ON r.movie_id = d.movie_id
JOIN actors a ON a.id = r.actor_id
WHERE lower(strip_accents(trim(a.first_name))) = lower(strip_accents(trim(p.first_name)))
  AND lower(strip_accents(trim(a.last_name))) = lower(strip_accents(trim(p.last_name)))
GROUP BY d.director_id, a.id
