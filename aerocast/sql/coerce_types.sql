SELECT snapshot, idelem,
       CASE WHEN regexp_full_match(trim(fecha_hora, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(trim(fecha_hora, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '%d/%m/%Y %H:%M:%S') END AS fecha_hora_ts,
       CASE WHEN regexp_full_match(trim(intensidad, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(intensidad, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS intensidad,
       CASE WHEN regexp_full_match(trim(ocupacion, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(ocupacion, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS ocupacion,
       CASE WHEN regexp_full_match(trim(carga, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(carga, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS carga
FROM traffic_readings
