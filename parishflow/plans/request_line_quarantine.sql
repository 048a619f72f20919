-- Lines naming no request, or with no quantity.
SELECT sc.solicitud_id, sc.cantidad,
       CASE WHEN NOT EXISTS (SELECT 1 FROM solicitud s WHERE s.id = sc.solicitud_id) THEN 'no_request'
            ELSE 'null_quantity' END AS motivo
FROM solicitud_cilindro sc
WHERE NOT EXISTS (SELECT 1 FROM solicitud s WHERE s.id = sc.solicitud_id) OR sc.cantidad IS NULL
