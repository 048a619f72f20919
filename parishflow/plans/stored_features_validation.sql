-- Stored rows breaking a rule, with the sorted names of the broken rules.
WITH checks AS (
    SELECT id, parroquia_id, fecha,
        list_filter([
            CASE WHEN consumo_7d > consumo_30d THEN 'consumo_orden' END,
            CASE WHEN created_at > updated_at THEN 'fechas' END,
            CASE WHEN consumo_7d IS NULL AND consumo_30d IS NULL AND promedio_12m IS NULL
                      AND dias_desde_ultima_entrega IS NULL AND entregas_pendientes IS NULL THEN 'incompleto' END,
            CASE WHEN proyeccion_72h <> CAST(ROUND(CAST(consumo_7d AS DECIMAL(18,2)) * 3 / 7, 2) AS DECIMAL(10,2)) THEN 'proyeccion' END,
            CASE WHEN consumo_7d = 0 AND indicador_riesgo <> 0 THEN 'riesgo' END,
            CASE WHEN consumo_7d <> 0 AND indicador_riesgo IS NOT NULL THEN 'riesgo_nulo' END
        ], lambda x: x IS NOT NULL) AS reglas
    FROM features_parroquia_daily
)
SELECT id, parroquia_id, fecha, reglas FROM checks WHERE len(reglas) > 0
