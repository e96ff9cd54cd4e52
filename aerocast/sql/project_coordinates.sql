WITH src AS (
  SELECT codigo_corto, CASE WHEN regexp_full_match(trim(replace(longitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(replace(longitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS longitud, CASE WHEN regexp_full_match(trim(replace(latitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(replace(latitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS latitud FROM air_stations
), pts_t AS (
  SELECT *, sinh(atanh(sin(radians(latitud))) - 0.08181919104281579 * atanh(0.08181919104281579 * sin(radians(latitud)))) AS __t, radians(longitud) - (-0.05235987755982989) AS __dl FROM src
), pts_c AS (
  SELECT *, atan2(__t, cos(__dl)) AS __xi, atanh(sin(__dl) / sqrt(1 + __t * __t)) AS __eta FROM pts_t
), pts AS (
  SELECT *,
    500000.0 + 6364902.16611274 * (__eta + 0.0008377318247344344 * cos(2 * __xi) * sinh(2 * __eta) + 7.608527788826164e-07 * cos(4 * __xi) * sinh(4 * __eta) + 1.1976380191731537e-09 * cos(6 * __xi) * sinh(6 * __eta) + 2.443376242510368e-12 * cos(8 * __xi) * sinh(8 * __eta)) AS st_x,
    0.0 + 6364902.16611274 * (__xi + 0.0008377318247344344 * sin(2 * __xi) * cosh(2 * __eta) + 7.608527788826164e-07 * sin(4 * __xi) * cosh(4 * __eta) + 1.1976380191731537e-09 * sin(6 * __xi) * cosh(6 * __eta) + 2.443376242510368e-12 * sin(8 * __xi) * cosh(8 * __eta)) AS st_y
  FROM pts_c
)
SELECT codigo_corto, longitud, latitud, st_x, st_y FROM pts
