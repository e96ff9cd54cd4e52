WITH recs AS (SELECT snapshot, unnest(records) AS r FROM weather_feed)
SELECT snapshot, r.estacion AS estacion, CASE WHEN regexp_full_match(trim(r.magnitud, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.magnitud, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS magnitud, r.ano AS ano, r.mes AS mes, r.dia AS dia
FROM recs WHERE CASE WHEN regexp_full_match(trim(r.magnitud, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.magnitud, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END IN (81, 82, 83, 86, 87, 89)
