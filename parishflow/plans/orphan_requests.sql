-- Requests that reach no parish, with the first broken link of the chain.
SELECT s.id, s.vocero_comunal,
       CASE WHEN NOT EXISTS (SELECT 1 FROM vocero_comunal v WHERE v.cedula = s.vocero_comunal) THEN 'no_spokesperson'
            WHEN NOT EXISTS (SELECT 1 FROM vocero_comunal v JOIN consejo_comunal cc ON cc.rif = v.consejo_comunal_rif
                             WHERE v.cedula = s.vocero_comunal) THEN 'no_council'
            WHEN NOT EXISTS (SELECT 1 FROM vocero_comunal v JOIN consejo_comunal cc ON cc.rif = v.consejo_comunal_rif
                             JOIN comunidad com ON com.id = cc.comunidad_id
                             WHERE v.cedula = s.vocero_comunal) THEN 'no_community'
            ELSE 'no_parish' END AS motivo
FROM solicitud s
WHERE NOT EXISTS (
    SELECT 1 FROM vocero_comunal v
    JOIN consejo_comunal cc ON cc.rif = v.consejo_comunal_rif
    JOIN comunidad com ON com.id = cc.comunidad_id
    JOIN parroquia p ON p.id = com.parroquia_id
    WHERE v.cedula = s.vocero_comunal)
