-- Each parish's latest snapshot on or before d (the newest snapshot day).
SELECT parroquia, id, fecha, litraje_total, litraje_movido
FROM (
    SELECT a.*, row_number() OVER (PARTITION BY parroquia
                                   ORDER BY fecha DESC, updated_at DESC NULLS LAST, id DESC) AS rn
    FROM almacen a
    WHERE parroquia IS NOT NULL AND fecha IS NOT NULL AND fecha <= (SELECT max(fecha) FROM almacen)
) t
WHERE rn = 1
