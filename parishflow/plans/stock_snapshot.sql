-- The largest stock total ever recorded, with the number of snapshot rows.
SELECT CAST(MAX(litraje_total) AS DECIMAL(10,2)) AS stock_actual,
       CAST(NULL AS DECIMAL(10,2)) AS stock_minimo,
       COUNT(*) AS filas
FROM almacen
