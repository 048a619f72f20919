-- Lines and cylinders per request; requests without lines have zeros.
SELECT s.id,
       (SELECT COUNT(*) FROM solicitud_cilindro sc WHERE sc.solicitud_id = s.id) AS lineas,
       COALESCE((SELECT SUM(sc.cantidad) FROM solicitud_cilindro sc WHERE sc.solicitud_id = s.id), 0) AS cantidad
FROM solicitud s
