WITH e AS (
  SELECT estacion, magnitud, "timestamp", created_at, y_real, y_pred, abs(y_real - y_pred) AS error
  FROM forecast_log
), m AS (
  SELECT estacion, avg(error) AS mean_error FROM e GROUP BY estacion
), alerts AS (
  SELECT e.*, coalesce(e.error > 2 * m.mean_error, false) AS alerta
  FROM e JOIN m USING (estacion)
)
SELECT estacion, "timestamp" AS "Date", y_real AS "Real", y_pred AS "Predicted", error AS "Error"
FROM alerts WHERE alerta AND "timestamp" >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 7 DAY
