-- Requests and cylinders per normalised status, all requests included.
WITH per_request AS (
    SELECT upper(trim(s.estado)) AS estado,
           COALESCE((SELECT SUM(sc.cantidad) FROM solicitud_cilindro sc WHERE sc.solicitud_id = s.id), 0) AS cantidad
    FROM solicitud s
)
SELECT estado,
       CASE WHEN estado IN ('FINALIZADA', 'EN ENTREGA') THEN 'fulfilled'
            WHEN estado IN ('PENDIENTE', 'EN PROCESO', 'POR PAGAR', 'VALIDANDO') THEN 'pending'
            ELSE 'other' END AS clase,
       COUNT(*) AS solicitudes, CAST(SUM(cantidad) AS BIGINT) AS cantidad
FROM per_request
GROUP BY estado
