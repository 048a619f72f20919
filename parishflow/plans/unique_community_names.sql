-- The smallest id of each name keeps it; every other community gets name-id.
SELECT c.id, c.nombre,
       CASE WHEN c.id = (SELECT MIN(o.id) FROM comunidad o WHERE o.nombre = c.nombre) THEN c.nombre
            ELSE c.nombre || '-' || CAST(c.id AS VARCHAR) END AS nombre_unico
FROM comunidad c
