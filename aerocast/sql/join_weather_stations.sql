WITH recs AS (SELECT snapshot, unnest(records) AS r FROM weather_feed)
SELECT snapshot, CASE WHEN regexp_full_match(trim(r.estacion, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.estacion, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS BIGINT) END AS estacion, r.magnitud AS magnitud, r.ano AS ano, r.mes AS mes,
       r.dia AS dia, w.estacion AS nom_estacion_meteo, w.altitud AS altitud_meteo, w.longitud AS lon_meteo,
       w.latitud AS lat_meteo
FROM recs JOIN weather_stations w ON CASE WHEN regexp_full_match(trim(r.estacion, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.estacion, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS BIGINT) END = w.codigo_corto
WHERE w.vv_81 = 'X' AND w.dv_82 = 'X' AND w.t_83 = 'X' AND w.hr_86 = 'X' AND w.pb_87 = 'X' AND w.p_89 = 'X'
