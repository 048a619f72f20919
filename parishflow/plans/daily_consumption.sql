-- Fulfilled requests and their cylinders per parish per day.
WITH att AS (
    SELECT s.id, s.fecha, p.id AS parroquia_id
    FROM solicitud s
    JOIN vocero_comunal v ON v.cedula = s.vocero_comunal
    JOIN consejo_comunal cc ON cc.rif = v.consejo_comunal_rif
    JOIN comunidad com ON com.id = cc.comunidad_id
    JOIN parroquia p ON p.id = com.parroquia_id
    WHERE upper(trim(s.estado)) IN ('FINALIZADA', 'EN ENTREGA')
)
SELECT parroquia_id, fecha, COUNT(*) AS solicitudes,
       CAST(COALESCE(SUM((SELECT SUM(sc.cantidad) FROM solicitud_cilindro sc WHERE sc.solicitud_id = att.id)), 0) AS BIGINT) AS cantidad
FROM att
GROUP BY parroquia_id, fecha
