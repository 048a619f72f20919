-- Fulfilled requests and cylinders per municipality per calendar month.
WITH att AS (
    SELECT s.id, CAST(date_trunc('month', s.fecha) AS DATE) AS mes, p.id AS parroquia_id, p.municipio_id
    FROM solicitud s
    JOIN vocero_comunal v ON v.cedula = s.vocero_comunal
    JOIN consejo_comunal cc ON cc.rif = v.consejo_comunal_rif
    JOIN comunidad com ON com.id = cc.comunidad_id
    JOIN parroquia p ON p.id = com.parroquia_id
    WHERE upper(trim(s.estado)) IN ('FINALIZADA', 'EN ENTREGA')
)
SELECT municipio_id, mes, COUNT(DISTINCT parroquia_id) AS parroquias, COUNT(*) AS solicitudes,
       CAST(COALESCE(SUM((SELECT SUM(sc.cantidad) FROM solicitud_cilindro sc WHERE sc.solicitud_id = att.id)), 0) AS BIGINT) AS cantidad
FROM att
GROUP BY municipio_id, mes
