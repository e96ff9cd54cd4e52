WITH hours AS (
  SELECT a.snapshot, a.estacion, a.magnitud, a.punto_muestreo, a.ano, a.mes, a.dia, h.hora,
         list_extract([h01, h02, h03, h04, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24], h.hora) AS valor,
         list_extract([v01, v02, v03, v04, v05, v06, v07, v08, v09, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24], h.hora) AS validacion
  FROM air_measurements a CROSS JOIN range(1, 25) h(hora)
), typed AS (
  SELECT estacion, magnitud, snapshot, CASE WHEN regexp_full_match(trim(valor, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(valor, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS valor,
         CAST(TRY_CAST(printf('%04d-%02d-%02d', ano, mes, dia) AS DATE) AS TIMESTAMP) + to_hours(hora) AS "timestamp"
  FROM hours WHERE validacion = 'V'
)
SELECT estacion, magnitud, "timestamp", snapshot, valor FROM (
  SELECT *, row_number() OVER (PARTITION BY estacion, magnitud, "timestamp"
                               ORDER BY snapshot DESC, valor ASC NULLS LAST) AS rk
  FROM typed WHERE "timestamp" IS NOT NULL
) WHERE rk = 1
