-- Waits are the distances between the delivery days of a community, today closing the last one.
WITH today AS (SELECT max(fecha) AS d FROM almacen),
delivery AS (
    SELECT DISTINCT c.comunidad_id, s.fecha
    FROM solicitud s
    JOIN vocero_comunal v ON v.cedula = s.vocero_comunal
    JOIN consejo_comunal c ON c.rif = v.consejo_comunal_rif
    WHERE upper(trim(s.estado, ' ')) IN ('FINALIZADA', 'EN ENTREGA') AND s.fecha <= (SELECT d FROM today)
),
wait AS (
    SELECT a.comunidad_id, a.fecha,
           coalesce((SELECT min(b.fecha) FROM delivery b WHERE b.comunidad_id = a.comunidad_id AND b.fecha > a.fecha),
                    (SELECT d FROM today)) - a.fecha AS days
    FROM delivery a
)
SELECT m.id, m.parroquia_id, count(w.fecha), max(w.fecha), (SELECT d FROM today) - max(w.fecha), max(w.days)
FROM (SELECT *, row_number() OVER () AS row_no FROM comunidad) m
LEFT JOIN wait w ON w.comunidad_id = m.id
GROUP BY m.row_no, m.id, m.parroquia_id
