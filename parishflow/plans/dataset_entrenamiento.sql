SELECT
  f.parroquia_id AS parroquia, f.fecha,
  f.consumo_7d, f.consumo_30d, f.promedio_12m, f.dias_desde_ultima_entrega, f.stock_actual, f.stock_minimo,
  f.entregas_pendientes, f.proyeccion_72h, f.indicador_riesgo,
  CASE
    WHEN f.stock_actual < 0.25 * coalesce(f.stock_minimo, 0) AND f.entregas_pendientes > 0 THEN 'riesgo'
    WHEN day.opens THEN 'abrir'
    WHEN day.closes THEN 'cerrar'
    ELSE 'normal'
  END AS etiqueta
FROM {database}.features_parroquia_daily AS f
LEFT JOIN (
  SELECT parroquia_id, edge.fecha, bool_or(edge.opens) AS opens, bool_or(NOT edge.opens) AS closes
  FROM {database}.periodo
  LATERAL VIEW inline(array(
    named_struct('fecha', fecha_inicio, 'opens', true),
    named_struct('fecha', fecha_final, 'opens', false)
  )) edge
  WHERE parroquia_id IS NOT NULL AND edge.fecha IS NOT NULL
  GROUP BY parroquia_id, edge.fecha
) AS day
ON f.parroquia_id = day.parroquia_id AND f.fecha = day.fecha
