-- Spokesperson → council → community → parish, by exact key matches.
SELECT v.cedula, cc.rif, com.id AS comunidad_id, p.id AS parroquia_id, p.municipio_id
FROM vocero_comunal v
JOIN consejo_comunal cc ON cc.rif = v.consejo_comunal_rif
JOIN comunidad com ON com.id = cc.comunidad_id
JOIN parroquia p ON p.id = com.parroquia_id
