WITH a_src AS (
  SELECT codigo_corto AS estacion, CASE WHEN regexp_full_match(trim(replace(longitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(replace(longitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(trim(replace(latitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(replace(latitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS lat FROM air_stations
), a_t AS (
  SELECT *, sinh(atanh(sin(radians(lat))) - 0.08181919104281579 * atanh(0.08181919104281579 * sin(radians(lat)))) AS __t, radians(lon) - (-0.05235987755982989) AS __dl FROM a_src
), a_c AS (
  SELECT *, atan2(__t, cos(__dl)) AS __xi, atanh(sin(__dl) / sqrt(1 + __t * __t)) AS __eta FROM a_t
), a AS (
  SELECT *,
    500000.0 + 6364902.16611274 * (__eta + 0.0008377318247344344 * cos(2 * __xi) * sinh(2 * __eta) + 7.608527788826164e-07 * cos(4 * __xi) * sinh(4 * __eta) + 1.1976380191731537e-09 * cos(6 * __xi) * sinh(6 * __eta) + 2.443376242510368e-12 * cos(8 * __xi) * sinh(8 * __eta)) AS st_x,
    0.0 + 6364902.16611274 * (__xi + 0.0008377318247344344 * sin(2 * __xi) * cosh(2 * __eta) + 7.608527788826164e-07 * sin(4 * __xi) * cosh(4 * __eta) + 1.1976380191731537e-09 * sin(6 * __xi) * cosh(6 * __eta) + 2.443376242510368e-12 * sin(8 * __xi) * cosh(8 * __eta)) AS st_y
  FROM a_c
),
s_src AS (
  SELECT DISTINCT id, CASE WHEN regexp_full_match(trim(replace(longitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(replace(longitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(trim(replace(latitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(replace(latitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS lat FROM (SELECT DISTINCT id, cod_cent, longitud, latitud FROM traffic_sensors)
), s_t AS (
  SELECT *, sinh(atanh(sin(radians(lat))) - 0.08181919104281579 * atanh(0.08181919104281579 * sin(radians(lat)))) AS __t, radians(lon) - (-0.05235987755982989) AS __dl FROM s_src
), s_c AS (
  SELECT *, atan2(__t, cos(__dl)) AS __xi, atanh(sin(__dl) / sqrt(1 + __t * __t)) AS __eta FROM s_t
), s AS (
  SELECT *,
    500000.0 + 6364902.16611274 * (__eta + 0.0008377318247344344 * cos(2 * __xi) * sinh(2 * __eta) + 7.608527788826164e-07 * cos(4 * __xi) * sinh(4 * __eta) + 1.1976380191731537e-09 * cos(6 * __xi) * sinh(6 * __eta) + 2.443376242510368e-12 * cos(8 * __xi) * sinh(8 * __eta)) AS st_x,
    0.0 + 6364902.16611274 * (__xi + 0.0008377318247344344 * sin(2 * __xi) * cosh(2 * __eta) + 7.608527788826164e-07 * sin(4 * __xi) * cosh(4 * __eta) + 1.1976380191731537e-09 * sin(6 * __xi) * cosh(6 * __eta) + 2.443376242510368e-12 * sin(8 * __xi) * cosh(8 * __eta)) AS st_y
  FROM s_c
),
pairs AS (
  SELECT a.estacion, s.id, sqrt((a.st_x - s.st_x) * (a.st_x - s.st_x) + (a.st_y - s.st_y) * (a.st_y - s.st_y)) AS dist_m
  FROM a, s WHERE a.st_x IS NOT NULL AND s.st_x IS NOT NULL
)
SELECT estacion, id, dist_m, dist_m <= 100 AS buffer_100, dist_m <= 200 AS buffer_200, dist_m <= 300 AS buffer_300,
       exp(-dist_m / 150) AS peso
FROM pairs WHERE dist_m <= 400
