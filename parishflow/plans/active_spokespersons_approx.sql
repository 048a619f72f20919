-- Requests and distinct filing spokespersons per parish per month (exact count).
SELECT p.id AS parroquia_id, CAST(date_trunc('month', s.fecha) AS DATE) AS mes,
       COUNT(*) AS solicitudes, COUNT(DISTINCT s.vocero_comunal) AS voceros_approx
FROM solicitud s
JOIN vocero_comunal v ON v.cedula = s.vocero_comunal
JOIN consejo_comunal cc ON cc.rif = v.consejo_comunal_rif
JOIN comunidad com ON com.id = cc.comunidad_id
JOIN parroquia p ON p.id = com.parroquia_id
GROUP BY 1, 2
