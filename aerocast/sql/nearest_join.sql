WITH a_src AS (
  SELECT codigo_corto AS estacion, estacion AS nom_estacion, CASE WHEN regexp_full_match(trim(replace(longitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(replace(longitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS longitud, CASE WHEN regexp_full_match(trim(replace(latitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(replace(latitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS latitud
  FROM air_stations
), a_t AS (
  SELECT *, sinh(atanh(sin(radians(latitud))) - 0.08181919104281579 * atanh(0.08181919104281579 * sin(radians(latitud)))) AS __t, radians(longitud) - (-0.05235987755982989) AS __dl FROM a_src
), a_c AS (
  SELECT *, atan2(__t, cos(__dl)) AS __xi, atanh(sin(__dl) / sqrt(1 + __t * __t)) AS __eta FROM a_t
), a AS (
  SELECT *,
    500000.0 + 6364902.16611274 * (__eta + 0.0008377318247344344 * cos(2 * __xi) * sinh(2 * __eta) + 7.608527788826164e-07 * cos(4 * __xi) * sinh(4 * __eta) + 1.1976380191731537e-09 * cos(6 * __xi) * sinh(6 * __eta) + 2.443376242510368e-12 * cos(8 * __xi) * sinh(8 * __eta)) AS st_x,
    0.0 + 6364902.16611274 * (__xi + 0.0008377318247344344 * sin(2 * __xi) * cosh(2 * __eta) + 7.608527788826164e-07 * sin(4 * __xi) * cosh(4 * __eta) + 1.1976380191731537e-09 * sin(6 * __xi) * cosh(6 * __eta) + 2.443376242510368e-12 * sin(8 * __xi) * cosh(8 * __eta)) AS st_y
  FROM a_c
),
w_src AS (
  SELECT codigo_corto AS estacion_meteo, CASE WHEN regexp_full_match(trim(replace(longitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(replace(longitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(trim(replace(latitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(replace(latitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS lat FROM weather_stations
  WHERE vv_81 = 'X' AND dv_82 = 'X' AND t_83 = 'X' AND hr_86 = 'X' AND pb_87 = 'X' AND p_89 = 'X'
), w_t AS (
  SELECT *, sinh(atanh(sin(radians(lat))) - 0.08181919104281579 * atanh(0.08181919104281579 * sin(radians(lat)))) AS __t, radians(lon) - (-0.05235987755982989) AS __dl FROM w_src
), w_c AS (
  SELECT *, atan2(__t, cos(__dl)) AS __xi, atanh(sin(__dl) / sqrt(1 + __t * __t)) AS __eta FROM w_t
), w AS (
  SELECT *,
    500000.0 + 6364902.16611274 * (__eta + 0.0008377318247344344 * cos(2 * __xi) * sinh(2 * __eta) + 7.608527788826164e-07 * cos(4 * __xi) * sinh(4 * __eta) + 1.1976380191731537e-09 * cos(6 * __xi) * sinh(6 * __eta) + 2.443376242510368e-12 * cos(8 * __xi) * sinh(8 * __eta)) AS st_x,
    0.0 + 6364902.16611274 * (__xi + 0.0008377318247344344 * sin(2 * __xi) * cosh(2 * __eta) + 7.608527788826164e-07 * sin(4 * __xi) * cosh(4 * __eta) + 1.1976380191731537e-09 * sin(6 * __xi) * cosh(6 * __eta) + 2.443376242510368e-12 * sin(8 * __xi) * cosh(8 * __eta)) AS st_y
  FROM w_c
),
located AS (SELECT * FROM a WHERE st_x IS NOT NULL AND st_y IS NOT NULL),
ranked AS (
  SELECT l.estacion, w.estacion_meteo,
         sqrt((l.st_x - w.st_x) * (l.st_x - w.st_x) + (l.st_y - w.st_y) * (l.st_y - w.st_y)) AS d,
         row_number() OVER (PARTITION BY l.estacion
           ORDER BY sqrt((l.st_x - w.st_x) * (l.st_x - w.st_x) + (l.st_y - w.st_y) * (l.st_y - w.st_y)), w.estacion_meteo) AS rk
  FROM located l, w WHERE w.st_x IS NOT NULL AND w.st_y IS NOT NULL
)
SELECT l.estacion, l.nom_estacion, l.longitud, l.latitud, l.st_x, l.st_y, r.estacion_meteo, r.d AS distance_to_meteo
FROM located l LEFT JOIN (SELECT * FROM ranked WHERE rk = 1) r USING (estacion)
