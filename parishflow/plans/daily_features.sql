WITH
place AS (
  SELECT v.cedula, m.parroquia_id
  FROM {database}.vocero_comunal AS v
  JOIN {database}.consejo_comunal AS c ON v.consejo_comunal_rif = c.rif
  JOIN {database}.comunidad AS m ON c.comunidad_id = m.id
),
request AS (
  SELECT id, fecha, vocero_comunal, upper(trim(estado)) AS estado FROM {database}.solicitud
),
handed_out AS (
  SELECT
    r.vocero_comunal AS cedula,
    l.cantidad,
    IF(r.fecha >= date_sub(dia, 7), l.cantidad, 0) AS week,
    IF(r.fecha >= date_sub(dia, 30), l.cantidad, 0) AS month
  FROM request AS r
  JOIN {database}.solicitud_cilindro AS l ON l.solicitud_id = r.id
  WHERE r.estado IN ('FINALIZADA', 'EN ENTREGA') AND r.fecha >= add_months(dia, -12) AND r.fecha <= dia
),
consumed AS (
  SELECT cedula, sum(week) AS c7, sum(month) AS c30, sum(cantidad) AS c12 FROM handed_out GROUP BY cedula
),
standing AS (
  SELECT
    vocero_comunal AS cedula,
    max(IF(estado IN ('FINALIZADA', 'EN ENTREGA'), fecha, NULL)) AS delivered,
    count_if(estado IN ('PENDIENTE', 'EN PROCESO', 'POR PAGAR', 'VALIDANDO')) AS pending
  FROM request
  GROUP BY vocero_comunal
),
parish AS (
  SELECT
    p.parroquia_id, sum(c.c7) AS c7, sum(c.c30) AS c30, sum(c.c12) AS c12, max(s.delivered) AS delivered, sum(s.pending) AS pending
  FROM place AS p
  JOIN standing AS s ON s.cedula = p.cedula
  LEFT JOIN consumed AS c ON c.cedula = p.cedula
  GROUP BY p.parroquia_id
)
SELECT
  p.id,
  dia,
  CAST(coalesce(a.c7, 0) AS DECIMAL(10,2)),
  CAST(coalesce(a.c30, 0) AS DECIMAL(10,2)),
  CAST(round(CAST(coalesce(a.c12, 0) AS DECIMAL(28,2)) / 12, 2) AS DECIMAL(10,2)),
  datediff(dia, coalesce(a.delivered, dia)),
  CAST((SELECT max(litraje_total) FROM {database}.almacen) AS DECIMAL(10,2)),
  CAST(NULL AS DECIMAL(10,2)),
  CAST(coalesce(a.pending, 0) AS INT),
  CAST(round(CAST(coalesce(a.c7, 0) AS DECIMAL(28,2)) * 3 / 7, 2) AS DECIMAL(10,2)),
  CAST(IF(coalesce(a.c7, 0) = 0, 0, NULL) AS DECIMAL(5,2)),
  'OK'
FROM {database}.parroquia AS p
LEFT JOIN parish AS a ON a.parroquia_id = p.id
