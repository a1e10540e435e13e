SELECT gender, 100.0 * COUNT(gender) / NULLIF((SELECT COUNT(gender) FROM actors), 0) AS gender_share FROM actors GROUP BY gender
