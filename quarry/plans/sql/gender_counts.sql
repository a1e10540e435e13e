SELECT gender, COUNT(gender) AS n_actors FROM actors GROUP BY gender
