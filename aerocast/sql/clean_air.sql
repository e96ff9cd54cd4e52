WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY estacion, magnitud, ano, mes, dia ORDER BY snapshot DESC) AS rk
  FROM air_measurements
), hours AS (
  SELECT estacion, magnitud, ano, mes, dia, h.hora,
         CAST(TRY_CAST(printf('%04d-%02d-%02d', ano, mes, dia) AS DATE) AS TIMESTAMP) + to_hours(h.hora) AS "timestamp",
         list_extract([h01, h02, h03, h04, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24], h.hora) AS valor_text,
         list_extract([v01, v02, v03, v04, v05, v06, v07, v08, v09, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24], h.hora) AS validacion
  FROM ranked CROSS JOIN range(1, 25) h(hora) WHERE rk = 1
), kept AS (
  SELECT estacion, magnitud, min(CASE WHEN regexp_full_match(trim(valor_text, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(valor_text, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AS valor, "timestamp" FROM hours
  WHERE validacion = 'V' AND "timestamp" >= TIMESTAMP '2025-12-30 00:00:00'
  GROUP BY estacion, magnitud, ano, mes, dia, hora, "timestamp"
), st_src AS (
  SELECT codigo_corto, estacion AS nom_estacion, altitud, CASE WHEN regexp_full_match(trim(replace(longitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(replace(longitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(trim(replace(latitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(replace(latitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS lat
  FROM air_stations
), st_t AS (
  SELECT *, sinh(atanh(sin(radians(lat))) - 0.08181919104281579 * atanh(0.08181919104281579 * sin(radians(lat)))) AS __t, radians(lon) - (-0.05235987755982989) AS __dl FROM st_src
), st_c AS (
  SELECT *, atan2(__t, cos(__dl)) AS __xi, atanh(sin(__dl) / sqrt(1 + __t * __t)) AS __eta FROM st_t
), st AS (
  SELECT *,
    500000.0 + 6364902.16611274 * (__eta + 0.0008377318247344344 * cos(2 * __xi) * sinh(2 * __eta) + 7.608527788826164e-07 * cos(4 * __xi) * sinh(4 * __eta) + 1.1976380191731537e-09 * cos(6 * __xi) * sinh(6 * __eta) + 2.443376242510368e-12 * cos(8 * __xi) * sinh(8 * __eta)) AS st_x,
    0.0 + 6364902.16611274 * (__xi + 0.0008377318247344344 * sin(2 * __xi) * cosh(2 * __eta) + 7.608527788826164e-07 * sin(4 * __xi) * cosh(4 * __eta) + 1.1976380191731537e-09 * sin(6 * __xi) * cosh(6 * __eta) + 2.443376242510368e-12 * sin(8 * __xi) * cosh(8 * __eta)) AS st_y
  FROM st_c
)
SELECT k.estacion, k.magnitud, k.valor, k."timestamp", s.nom_estacion, s.altitud, s.lon AS longitud,
       s.lat AS latitud, s.st_x, s.st_y
FROM kept k LEFT JOIN st s ON k.estacion = s.codigo_corto
