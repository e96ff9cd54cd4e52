WITH r AS (
  SELECT DISTINCT *,
         CASE WHEN regexp_full_match(trim(fecha_hora, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN date_trunc('hour', try_strptime(trim(fecha_hora, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '%d/%m/%Y %H:%M:%S')) END AS fecha
  FROM traffic_readings
), k AS (
  SELECT * FROM r WHERE idelem IS NOT NULL AND fecha IS NOT NULL
), newest AS (
  SELECT * FROM k WHERE snapshot = (SELECT max(snapshot) FROM k k2 WHERE k2.idelem = k.idelem AND k2.fecha = k.fecha)
)
SELECT idelem, CAST(fecha AS TIMESTAMP) AS fecha, max(snapshot) AS snapshot, CAST(count(*) AS BIGINT) AS readings,
       avg(CASE WHEN regexp_full_match(trim(intensidad, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(intensidad, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AS intensidad,
       avg(CASE WHEN regexp_full_match(trim(ocupacion, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(ocupacion, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AS ocupacion,
       avg(CASE WHEN regexp_full_match(trim(carga, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(carga, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END) AS carga
FROM newest GROUP BY idelem, fecha
