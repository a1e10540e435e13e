WITH r AS (SELECT DISTINCT * FROM movie_roles)
SELECT CAST(floor(m.year / 10) * 10 AS INTEGER) AS decade,
       COUNT(*) FILTER (WHERE a.gender = 'F') AS n_f, COUNT(*) FILTER (WHERE a.gender = 'M') AS n_m,
       100.0 * COUNT(*) FILTER (WHERE a.gender = 'F') / COUNT(*) AS f_share
FROM r JOIN movies m ON m.id = r.movie_id JOIN actors a ON a.id = r.actor_id
WHERE m.year IS NOT NULL AND a.gender IN ('F', 'M')
GROUP BY 1
