-- Pending requests per parish and normalised status, with the oldest and newest date.
WITH att AS (
    SELECT upper(trim(s.estado)) AS estado, s.fecha, p.id AS parroquia_id
    FROM solicitud s
    JOIN vocero_comunal v ON v.cedula = s.vocero_comunal
    JOIN consejo_comunal cc ON cc.rif = v.consejo_comunal_rif
    JOIN comunidad com ON com.id = cc.comunidad_id
    JOIN parroquia p ON p.id = com.parroquia_id
)
SELECT parroquia_id, estado, COUNT(*) AS solicitudes, MIN(fecha) AS mas_antigua, MAX(fecha) AS mas_reciente
FROM att
WHERE estado IN ('PENDIENTE', 'EN PROCESO', 'POR PAGAR', 'VALIDANDO')
GROUP BY parroquia_id, estado
