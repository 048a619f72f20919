-- Requests per spokesperson id as written.
SELECT vocero_comunal, COUNT(*) AS n FROM solicitud GROUP BY vocero_comunal
