WITH e AS (
  SELECT estacion, magnitud, "timestamp", created_at, y_real, y_pred, abs(y_real - y_pred) AS error
  FROM forecast_log
), m AS (
  SELECT estacion, avg(error) AS mean_error FROM e GROUP BY estacion
), alerts AS (
  SELECT e.*, coalesce(e.error > 2 * m.mean_error, false) AS alerta
  FROM e JOIN m USING (estacion)
), ranked AS (
  SELECT estacion, "timestamp",
         row_number() OVER (PARTITION BY estacion ORDER BY "timestamp" DESC) AS rk
  FROM alerts WHERE alerta AND "timestamp" >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 7 DAY
)
SELECT estacion, string_agg(strftime("timestamp", '%H:%M %d/%m'), ', ' ORDER BY rk) AS alert_times
FROM ranked WHERE rk <= 5 GROUP BY estacion
