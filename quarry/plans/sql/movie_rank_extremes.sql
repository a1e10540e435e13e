(SELECT 'highest' AS extreme, id, name, rank FROM movies WHERE rank IS NOT NULL ORDER BY rank DESC, id LIMIT 1)
UNION ALL
(SELECT 'lowest', id, name, rank FROM movies WHERE rank IS NOT NULL ORDER BY rank ASC, id LIMIT 1)
