WITH e AS (
  SELECT estacion, magnitud, "timestamp", created_at, y_real, y_pred, abs(y_real - y_pred) AS error
  FROM forecast_log
), m AS (
  SELECT estacion, avg(error) AS mean_error FROM e GROUP BY estacion
), alerts AS (
  SELECT e.*, coalesce(e.error > 2 * m.mean_error, false) AS alerta
  FROM e JOIN m USING (estacion)
)
SELECT estacion,
       round_even(sqrt(avg(error * error)), 2) AS rmse,
       round_even(avg(error), 2) AS mae,
       CAST(count(*) FILTER (WHERE alerta) AS BIGINT) AS alerts,
       CAST(count(y_pred) AS BIGINT) AS predictions
FROM alerts GROUP BY estacion
