WITH e AS (
  SELECT estacion, magnitud, "timestamp", created_at, y_real, y_pred, abs(y_real - y_pred) AS error
  FROM forecast_log
), m AS (
  SELECT estacion, avg(error) AS mean_error FROM e GROUP BY estacion
), alerts AS (
  SELECT e.*, coalesce(e.error > 2 * m.mean_error, false) AS alerta
  FROM e JOIN m USING (estacion)
), agg AS (
  SELECT estacion,
         count(*) FILTER (WHERE "timestamp" >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 7 DAY) AS kept,
         sqrt(avg(error * error) FILTER (WHERE "timestamp" >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 7 DAY)) AS rmse,
         avg(error) FILTER (WHERE "timestamp" >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 7 DAY) AS mae,
         CAST(count(*) FILTER (WHERE alerta AND "timestamp" >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 7 DAY) AS BIGINT) AS alerts
  FROM alerts GROUP BY estacion
)
SELECT estacion,
       CASE WHEN kept = 0 THEN 0.0 ELSE rmse END AS rmse,
       CASE WHEN kept = 0 THEN 0.0 ELSE mae END AS mae,
       alerts,
       CASE WHEN alerts = 0 THEN 'ok'
            WHEN (CASE WHEN kept = 0 THEN 0.0 ELSE rmse END) > 10 THEN 'severe'
            ELSE 'warning' END AS status
FROM agg
