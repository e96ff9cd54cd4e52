WITH e AS (
  SELECT estacion, magnitud, "timestamp", created_at, y_real, y_pred, abs(y_real - y_pred) AS error
  FROM forecast_log
), m AS (
  SELECT estacion, avg(error) AS mean_error FROM e GROUP BY estacion
), alerts AS (
  SELECT e.*, coalesce(e.error > 2 * m.mean_error, false) AS alerta
  FROM e JOIN m USING (estacion)
)
SELECT estacion, avg(error) AS error_medio,
       CAST(count(*) FILTER (WHERE alerta) AS BIGINT) AS alertas,
       CASE WHEN count(*) FILTER (WHERE alerta) > 5 THEN 'red'
            WHEN count(*) FILTER (WHERE alerta) > 0 THEN 'orange' ELSE 'green' END AS status
FROM alerts GROUP BY estacion
