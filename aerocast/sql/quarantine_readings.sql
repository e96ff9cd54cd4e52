WITH weather AS (
  SELECT snapshot, unnest(records, recursive := true) FROM weather_feed
), records AS (
  SELECT 'air' AS feed, snapshot, estacion, false AS no_magnitude,
         TRY_CAST(printf('%04d-%02d-%02d', ano, mes, dia) AS DATE) IS NULL AS no_date,
         coalesce(estacion NOT IN (SELECT codigo_corto FROM air_stations), true) AS no_station,
         [h01, h02, h03, h04, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24] AS h,
         [v01, v02, v03, v04, v05, v06, v07, v08, v09, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24] AS v
  FROM air_measurements
  UNION ALL
  SELECT 'meteo', snapshot, TRY_CAST(trim(estacion) AS BIGINT), TRY_CAST(trim(magnitud) AS INT) IS NULL,
         TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(trim(ano) AS INT), TRY_CAST(trim(mes) AS INT), TRY_CAST(trim(dia) AS INT)) AS DATE) IS NULL,
         coalesce(TRY_CAST(trim(estacion) AS BIGINT) NOT IN (SELECT codigo_corto FROM weather_stations), true),
         [h01, h02, h03, h04, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24],
         [v01, v02, v03, v04, v05, v06, v07, v08, v09, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24]
  FROM weather
), hours AS (
  SELECT * EXCLUDE (h, v), trim(list_extract(h, n), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS valor,
         list_extract(v, n) AS flag
  FROM records CROSS JOIN range(1, 25) r(n)
), traffic AS (
  SELECT 'traffic' AS feed, snapshot, idelem AS estacion, 'V' AS flag, false AS no_magnitude,
         try_strptime(trim(fecha_hora), '%d/%m/%Y %H:%M:%S') IS NULL AS no_date,
         coalesce(idelem NOT IN (SELECT id FROM traffic_sensors), true) AS no_station,
         coalesce(list_bool_and([regexp_full_match(trim(x, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?')
                                 FOR x IN [coalesce(intensidad, ''), coalesce(ocupacion, ''), coalesce(carga, '')]]), false) AS readable
  FROM traffic_readings
), units AS (
  SELECT feed, snapshot, estacion, flag, no_magnitude, no_date, no_station,
         coalesce(regexp_full_match(valor, '[+-]?[0-9]+(\.[0-9]+)?'), false) AS readable FROM hours
  UNION ALL BY NAME SELECT * FROM traffic
), reasons AS (
  SELECT feed, estacion, snapshot, 'flag' AS reason FROM units WHERE flag IS NULL OR flag NOT IN ('V', 'N')
  UNION ALL SELECT feed, estacion, snapshot, 'value' FROM units WHERE flag = 'V' AND NOT readable
  UNION ALL SELECT feed, estacion, snapshot, 'date' FROM units WHERE no_date
  UNION ALL SELECT feed, estacion, snapshot, 'magnitude' FROM units WHERE no_magnitude
  UNION ALL SELECT feed, estacion, snapshot, 'station' FROM units WHERE no_station
)
SELECT feed, estacion, reason, count(*) AS units, max(snapshot) AS last_snapshot FROM reasons GROUP BY ALL
