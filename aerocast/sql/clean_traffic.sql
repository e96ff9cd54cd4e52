WITH r AS (
  SELECT DISTINCT * FROM traffic_readings
), f AS (
  SELECT *, CASE WHEN regexp_full_match(trim(fecha_hora, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN date_trunc('hour', try_strptime(trim(fecha_hora, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '%d/%m/%Y %H:%M:%S')) END AS fecha FROM r
), newest AS (
  SELECT * FROM (
    SELECT *, max(snapshot) OVER (PARTITION BY idelem, fecha) AS newest_snapshot FROM f
  ) WHERE snapshot = newest_snapshot
), c_src AS (
  SELECT DISTINCT id, cod_cent, CASE WHEN regexp_full_match(trim(replace(longitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(replace(longitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(trim(replace(latitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(replace(latitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS lat
  FROM (SELECT DISTINCT id, cod_cent, longitud, latitud FROM traffic_sensors)
), c_t AS (
  SELECT *, sinh(atanh(sin(radians(lat))) - 0.08181919104281579 * atanh(0.08181919104281579 * sin(radians(lat)))) AS __t, radians(lon) - (-0.05235987755982989) AS __dl FROM c_src
), c_c AS (
  SELECT *, atan2(__t, cos(__dl)) AS __xi, atanh(sin(__dl) / sqrt(1 + __t * __t)) AS __eta FROM c_t
), c AS (
  SELECT *,
    500000.0 + 6364902.16611274 * (__eta + 0.0008377318247344344 * cos(2 * __xi) * sinh(2 * __eta) + 7.608527788826164e-07 * cos(4 * __xi) * sinh(4 * __eta) + 1.1976380191731537e-09 * cos(6 * __xi) * sinh(6 * __eta) + 2.443376242510368e-12 * cos(8 * __xi) * sinh(8 * __eta)) AS st_x,
    0.0 + 6364902.16611274 * (__xi + 0.0008377318247344344 * sin(2 * __xi) * cosh(2 * __eta) + 7.608527788826164e-07 * sin(4 * __xi) * cosh(4 * __eta) + 1.1976380191731537e-09 * sin(6 * __xi) * cosh(6 * __eta) + 2.443376242510368e-12 * sin(8 * __xi) * cosh(8 * __eta)) AS st_y
  FROM c_c
)
SELECT c.id, c.cod_cent, CAST(n.fecha AS TIMESTAMP) AS fecha,
       CASE WHEN regexp_full_match(trim(n.intensidad, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(n.intensidad, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS intensidad, CASE WHEN regexp_full_match(trim(n.ocupacion, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(n.ocupacion, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS ocupacion, CASE WHEN regexp_full_match(trim(n.carga, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(n.carga, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS carga,
       c.lon AS longitud, c.lat AS latitud, c.st_x, c.st_y
FROM newest n LEFT JOIN c ON n.idelem = c.id
