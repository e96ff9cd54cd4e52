SELECT fecha_hora,
       CASE WHEN regexp_full_match(trim(fecha_hora, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN date_trunc('hour', try_strptime(trim(fecha_hora, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '%d/%m/%Y %H:%M:%S')) END AS fecha
FROM (SELECT DISTINCT fecha_hora FROM traffic_readings)
