-- One join gives each parish-day both the week its projection rests on and the three days it foretold.
WITH quantity AS (
    SELECT m.parroquia_id, s.fecha, sum(l.cantidad) AS n
    FROM solicitud s
    JOIN solicitud_cilindro l ON l.solicitud_id = s.id
    JOIN vocero_comunal v ON v.cedula = s.vocero_comunal
    JOIN consejo_comunal c ON c.rif = v.consejo_comunal_rif
    JOIN comunidad m ON m.id = c.comunidad_id
    WHERE upper(trim(s.estado, ' ')) IN ('FINALIZADA', 'EN ENTREGA')
    GROUP BY ALL
),
day AS (
    SELECT p.id, unnest(generate_series(a.d - INTERVAL 1 YEAR + INTERVAL 1 DAY, a.d::TIMESTAMP, INTERVAL 1 DAY))::DATE AS fecha
    FROM parroquia p, (SELECT max(fecha) AS d FROM almacen) a
),
compared AS (
    SELECT day.id, day.fecha,
           round(coalesce(sum(n) FILTER (q.fecha <= day.fecha), 0) * 3 / 7, 2)::DECIMAL(14, 2) AS projected,
           coalesce(sum(n) FILTER (q.fecha > day.fecha), 0)::BIGINT AS followed
    FROM day LEFT JOIN quantity q ON q.parroquia_id = day.id AND q.fecha BETWEEN day.fecha - 7 AND day.fecha + 3
    GROUP BY day.id, day.fecha
)
SELECT id, date_trunc('month', fecha)::DATE, count(*), sum(projected), sum(followed), sum(abs(projected - followed)), count(*) FILTER (followed > projected)
FROM compared
GROUP BY ALL
