-- The first five stored rows in (fecha, parroquia_id) order.
SELECT id, parroquia_id, fecha, consumo_7d, consumo_30d, promedio_12m, dias_desde_ultima_entrega, stock_actual,
       stock_minimo, entregas_pendientes, proyeccion_72h, indicador_riesgo, calidad_datos, created_at, updated_at
FROM features_parroquia_daily
ORDER BY fecha, parroquia_id
LIMIT 5
