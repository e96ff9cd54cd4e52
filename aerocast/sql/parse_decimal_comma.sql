SELECT id,
       CASE WHEN regexp_full_match(trim(replace(longitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(replace(longitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS longitud,
       CASE WHEN regexp_full_match(trim(replace(latitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(replace(latitud, ',', '.'), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS latitud
FROM traffic_sensors
