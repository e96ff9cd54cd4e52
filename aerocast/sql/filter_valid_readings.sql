WITH hours AS (
  SELECT a.snapshot, a.estacion, a.magnitud, a.punto_muestreo, a.ano, a.mes, a.dia, h.hora,
         list_extract([h01, h02, h03, h04, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24], h.hora) AS valor,
         list_extract([v01, v02, v03, v04, v05, v06, v07, v08, v09, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24], h.hora) AS validacion
  FROM air_measurements a CROSS JOIN range(1, 25) h(hora)
)
SELECT * FROM hours WHERE validacion = 'V'
