-- Each request that reaches a parish, with its normalised status and status class.
SELECT s.id, s.fecha, upper(trim(s.estado)) AS estado,
       CASE WHEN upper(trim(s.estado)) IN ('FINALIZADA', 'EN ENTREGA') THEN 'fulfilled'
            WHEN upper(trim(s.estado)) IN ('PENDIENTE', 'EN PROCESO', 'POR PAGAR', 'VALIDANDO') THEN 'pending'
            ELSE 'other' END AS clase,
       p.id AS parroquia_id
FROM solicitud s
JOIN vocero_comunal v ON v.cedula = s.vocero_comunal
JOIN consejo_comunal cc ON cc.rif = v.consejo_comunal_rif
JOIN comunidad com ON com.id = cc.comunidad_id
JOIN parroquia p ON p.id = com.parroquia_id
