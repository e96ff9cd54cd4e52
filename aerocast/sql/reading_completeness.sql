WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY estacion, magnitud, ano, mes, dia
                                 ORDER BY snapshot DESC, h01 ASC NULLS FIRST, h02 ASC NULLS FIRST, h03 ASC NULLS FIRST, h04 ASC NULLS FIRST, h05 ASC NULLS FIRST, h06 ASC NULLS FIRST, h07 ASC NULLS FIRST, h08 ASC NULLS FIRST, h09 ASC NULLS FIRST, h10 ASC NULLS FIRST, h11 ASC NULLS FIRST, h12 ASC NULLS FIRST, h13 ASC NULLS FIRST, h14 ASC NULLS FIRST, h15 ASC NULLS FIRST, h16 ASC NULLS FIRST, h17 ASC NULLS FIRST, h18 ASC NULLS FIRST, h19 ASC NULLS FIRST, h20 ASC NULLS FIRST, h21 ASC NULLS FIRST, h22 ASC NULLS FIRST, h23 ASC NULLS FIRST, h24 ASC NULLS FIRST, v01 ASC NULLS FIRST, v02 ASC NULLS FIRST, v03 ASC NULLS FIRST, v04 ASC NULLS FIRST, v05 ASC NULLS FIRST, v06 ASC NULLS FIRST, v07 ASC NULLS FIRST, v08 ASC NULLS FIRST, v09 ASC NULLS FIRST, v10 ASC NULLS FIRST, v11 ASC NULLS FIRST, v12 ASC NULLS FIRST, v13 ASC NULLS FIRST, v14 ASC NULLS FIRST, v15 ASC NULLS FIRST, v16 ASC NULLS FIRST, v17 ASC NULLS FIRST, v18 ASC NULLS FIRST, v19 ASC NULLS FIRST, v20 ASC NULLS FIRST, v21 ASC NULLS FIRST, v22 ASC NULLS FIRST, v23 ASC NULLS FIRST, v24 ASC NULLS FIRST, provincia ASC NULLS FIRST, municipio ASC NULLS FIRST, punto_muestreo ASC NULLS FIRST) AS rk
    FROM air_measurements
  ) WHERE rk = 1
), hours AS (
  SELECT estacion, magnitud, ano, mes, dia, snapshot,
         list_extract([h01, h02, h03, h04, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24], h.hora) AS valor,
         list_extract([v01, v02, v03, v04, v05, v06, v07, v08, v09, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24], h.hora) AS validacion
  FROM cur CROSS JOIN range(1, 25) h(hora)
)
SELECT estacion, magnitud, TRY_CAST(printf('%04d-%02d-%02d', ano, mes, dia) AS DATE) AS fecha, ano, mes, dia, snapshot,
       CAST(count(*) FILTER (WHERE validacion = 'V') AS BIGINT) AS valid_hours,
       CAST(count(*) FILTER (WHERE validacion = 'V' AND CASE WHEN regexp_full_match(trim(valor, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(valor, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END IS NOT NULL) AS BIGINT) AS usable_hours,
       CAST(count(*) FILTER (WHERE validacion = 'V' AND CASE WHEN regexp_full_match(trim(valor, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(valor, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END < 0) AS BIGINT) AS negative_hours,
       count(*) FILTER (WHERE validacion = 'V' AND CASE WHEN regexp_full_match(trim(valor, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(valor, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END IS NOT NULL) = 24 AS complete
FROM hours GROUP BY estacion, magnitud, ano, mes, dia, snapshot
