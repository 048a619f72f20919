-- Two-sample KS distance per model feature between the year before the last
-- stored year (baseline) and the last stored year (current), non-NULL values.
WITH bounds AS (SELECT max(fecha) AS last_day FROM features_parroquia_daily),
periods AS (
    SELECT last_day - 729 AS b0, last_day - 365 AS b1, last_day - 364 AS c0, last_day AS c1 FROM bounds
),
tagged AS (
    SELECT f.*, (f.fecha BETWEEN p.b0 AND p.b1) AS in_base, (f.fecha BETWEEN p.c0 AND p.c1) AS in_current
    FROM features_parroquia_daily f, periods p
),
long AS (
    SELECT columna, CAST(value AS DOUBLE) AS value, in_base, in_current
    FROM (UNPIVOT (SELECT in_base, in_current,
                          CAST(consumo_7d AS DOUBLE) AS consumo_7d, CAST(consumo_30d AS DOUBLE) AS consumo_30d,
                          CAST(promedio_12m AS DOUBLE) AS promedio_12m,
                          CAST(dias_desde_ultima_entrega AS DOUBLE) AS dias_desde_ultima_entrega,
                          CAST(stock_actual AS DOUBLE) AS stock_actual, CAST(stock_minimo AS DOUBLE) AS stock_minimo,
                          CAST(entregas_pendientes AS DOUBLE) AS entregas_pendientes,
                          CAST(proyeccion_72h AS DOUBLE) AS proyeccion_72h,
                          CAST(indicador_riesgo AS DOUBLE) AS indicador_riesgo
                   FROM tagged)
           ON consumo_7d, consumo_30d, promedio_12m, dias_desde_ultima_entrega, stock_actual, stock_minimo,
              entregas_pendientes, proyeccion_72h, indicador_riesgo
           INTO NAME columna VALUE value)
),
per_value AS (
    SELECT columna, value,
           SUM(CASE WHEN in_base THEN 1 ELSE 0 END) AS nb,
           SUM(CASE WHEN in_current THEN 1 ELSE 0 END) AS na
    FROM long GROUP BY columna, value
),
running AS (
    SELECT columna,
           SUM(nb) OVER (PARTITION BY columna ORDER BY value) AS cb,
           SUM(na) OVER (PARTITION BY columna ORDER BY value) AS ca,
           SUM(nb) OVER (PARTITION BY columna) AS n_base,
           SUM(na) OVER (PARTITION BY columna) AS n_actual
    FROM per_value
)
SELECT columna, CAST(n_base AS BIGINT) AS n_base, CAST(n_actual AS BIGINT) AS n_actual,
       MAX(ABS(cb / n_base - ca / n_actual)) AS d
FROM running
WHERE n_base > 0 AND n_actual > 0
GROUP BY columna, n_base, n_actual
