WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY estacion, magnitud, "timestamp"
               ORDER BY created_at DESC, y_pred DESC NULLS LAST, y_real DESC NULLS LAST) AS rk
    FROM forecast_log
  ) WHERE rk = 1
), newest AS (
  SELECT *, rank() OVER (PARTITION BY estacion, magnitud, ano, mes, dia ORDER BY snapshot DESC) AS rk
  FROM air_measurements
), hours AS (
  SELECT estacion, magnitud,
         CAST(TRY_CAST(printf('%04d-%02d-%02d', ano, mes, dia) AS DATE) AS TIMESTAMP) + to_hours(h.hora) AS "timestamp",
         trim(list_extract([h01, h02, h03, h04, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24], h.hora), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS valor,
         list_extract([v01, v02, v03, v04, v05, v06, v07, v08, v09, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24], h.hora) AS validacion
  FROM newest CROSS JOIN range(1, 25) h(hora) WHERE rk = 1
), readings AS (
  SELECT estacion, magnitud, "timestamp",
         min(CASE WHEN regexp_full_match(valor, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(valor AS DOUBLE) END) AS y_now
  FROM hours WHERE validacion = 'V' AND "timestamp" IS NOT NULL GROUP BY ALL
), judged AS (
  SELECT l.estacion, l.magnitud, l."timestamp", y_pred, y_real, y_now,
         abs(y_real - y_pred) AS error, abs(y_now - y_pred) AS error_now
  FROM latest l LEFT JOIN readings USING (estacion, magnitud, "timestamp")
)
SELECT *, coalesce(error > 2 * avg(error) OVER (PARTITION BY estacion), false) AS alerta,
       coalesce(error_now > 2 * avg(error_now) OVER (PARTITION BY estacion), false) AS alerta_now
FROM judged
