(SELECT 'oldest' AS extreme, id, name, year FROM movies ORDER BY year ASC NULLS FIRST, id LIMIT 1)
UNION ALL
(SELECT 'newest', id, name, year FROM movies WHERE year IS NOT NULL ORDER BY year DESC, id LIMIT 1)
