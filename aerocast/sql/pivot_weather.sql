WITH recs AS (
  SELECT snapshot, CASE WHEN regexp_full_match(trim(r.estacion, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.estacion, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS BIGINT) END AS estacion, CASE WHEN regexp_full_match(trim(r.magnitud, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.magnitud, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS magnitud,
         CASE WHEN regexp_full_match(trim(r.ano, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.ano, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS ano, CASE WHEN regexp_full_match(trim(r.mes, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.mes, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS mes, CASE WHEN regexp_full_match(trim(r.dia, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.dia, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS INTEGER) END AS dia,
         r.h01, r.h02, r.h03, r.h04, r.h05, r.h06, r.h07, r.h08, r.h09, r.h10, r.h11, r.h12, r.h13, r.h14, r.h15, r.h16, r.h17, r.h18, r.h19, r.h20, r.h21, r.h22, r.h23, r.h24, r.v01, r.v02, r.v03, r.v04, r.v05, r.v06, r.v07, r.v08, r.v09, r.v10, r.v11, r.v12, r.v13, r.v14, r.v15, r.v16, r.v17, r.v18, r.v19, r.v20, r.v21, r.v22, r.v23, r.v24,
         [r.h01, r.h02, r.h03, r.h04, r.h05, r.h06, r.h07, r.h08, r.h09, r.h10, r.h11, r.h12, r.h13, r.h14, r.h15, r.h16, r.h17, r.h18, r.h19, r.h20, r.h21, r.h22, r.h23, r.h24] AS hv,
         [r.v01, r.v02, r.v03, r.v04, r.v05, r.v06, r.v07, r.v08, r.v09, r.v10, r.v11, r.v12, r.v13, r.v14, r.v15, r.v16, r.v17, r.v18, r.v19, r.v20, r.v21, r.v22, r.v23, r.v24] AS fv
  FROM (SELECT snapshot, unnest(records) AS r FROM weather_feed)
), keyed AS (
  SELECT * FROM recs
  WHERE estacion IS NOT NULL AND magnitud IS NOT NULL AND ano IS NOT NULL AND mes IS NOT NULL AND dia IS NOT NULL
), newest AS (
  SELECT * FROM (
    SELECT *, rank() OVER (PARTITION BY estacion, magnitud, ano, mes, dia ORDER BY snapshot DESC) AS rk
    FROM keyed
  ) WHERE rk = 1
), hours AS (
  SELECT estacion, magnitud, CAST(TRY_CAST(printf('%04d-%02d-%02d', ano, mes, dia) AS DATE) AS TIMESTAMP) + to_hours(h.hora) AS "timestamp",
         list_extract(hv, h.hora) AS valor_text, list_extract(fv, h.hora) AS validacion
  FROM newest CROSS JOIN range(1, 25) h(hora)
), vals AS (
  SELECT estacion, magnitud, "timestamp", CASE WHEN regexp_full_match(trim(valor_text, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(valor_text, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS valor FROM hours
  WHERE validacion = 'V' AND magnitud IN (81, 82, 83, 86, 87, 89)
)
SELECT estacion, "timestamp",
       min(valor) FILTER (WHERE magnitud = 81) AS "VV", min(valor) FILTER (WHERE magnitud = 82) AS "DV",
       min(valor) FILTER (WHERE magnitud = 83) AS "T", min(valor) FILTER (WHERE magnitud = 86) AS "HR",
       min(valor) FILTER (WHERE magnitud = 87) AS "PB", min(valor) FILTER (WHERE magnitud = 89) AS "P"
FROM vals WHERE valor IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY estacion, "timestamp"
