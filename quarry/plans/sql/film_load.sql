-- Per table: rows read, exact copies beyond the first, rows whose key is NULL
-- or claimed by two different rows, and the rest, which are written.
SELECT 'movies' AS table_name,
       CAST(SUM(d.copies) AS BIGINT) AS rows_read,
       CAST(SUM(d.copies - 1) AS BIGINT) AS rows_duplicate,
       CAST(COUNT(*) FILTER (WHERE d.id IS NULL OR c.claims > 1) AS BIGINT) AS rows_quarantined,
       CAST(COUNT(*) FILTER (WHERE NOT (d.id IS NULL OR c.claims > 1)) AS BIGINT) AS rows_written
FROM (SELECT *, COUNT(*) AS copies FROM movies GROUP BY ALL) d
  LEFT JOIN (SELECT id, COUNT(*) AS claims FROM (SELECT DISTINCT * FROM movies) GROUP BY id) c
    ON d.id = c.id
UNION ALL
SELECT 'actors' AS table_name,
       CAST(SUM(d.copies) AS BIGINT) AS rows_read,
       CAST(SUM(d.copies - 1) AS BIGINT) AS rows_duplicate,
       CAST(COUNT(*) FILTER (WHERE d.id IS NULL OR c.claims > 1) AS BIGINT) AS rows_quarantined,
       CAST(COUNT(*) FILTER (WHERE NOT (d.id IS NULL OR c.claims > 1)) AS BIGINT) AS rows_written
FROM (SELECT *, COUNT(*) AS copies FROM actors GROUP BY ALL) d
  LEFT JOIN (SELECT id, COUNT(*) AS claims FROM (SELECT DISTINCT * FROM actors) GROUP BY id) c
    ON d.id = c.id
UNION ALL
SELECT 'directors' AS table_name,
       CAST(SUM(d.copies) AS BIGINT) AS rows_read,
       CAST(SUM(d.copies - 1) AS BIGINT) AS rows_duplicate,
       CAST(COUNT(*) FILTER (WHERE d.id IS NULL OR c.claims > 1) AS BIGINT) AS rows_quarantined,
       CAST(COUNT(*) FILTER (WHERE NOT (d.id IS NULL OR c.claims > 1)) AS BIGINT) AS rows_written
FROM (SELECT *, COUNT(*) AS copies FROM directors GROUP BY ALL) d
  LEFT JOIN (SELECT id, COUNT(*) AS claims FROM (SELECT DISTINCT * FROM directors) GROUP BY id) c
    ON d.id = c.id
UNION ALL
SELECT 'movie_roles' AS table_name,
       CAST(SUM(d.copies) AS BIGINT) AS rows_read,
       CAST(SUM(d.copies - 1) AS BIGINT) AS rows_duplicate,
       CAST(COUNT(*) FILTER (WHERE d.actor_id IS NULL OR d.movie_id IS NULL) AS BIGINT) AS rows_quarantined,
       CAST(COUNT(*) FILTER (WHERE NOT (d.actor_id IS NULL OR d.movie_id IS NULL)) AS BIGINT) AS rows_written
FROM (SELECT *, COUNT(*) AS copies FROM movie_roles GROUP BY ALL) d
