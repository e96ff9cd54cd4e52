WITH forecasts AS (
  SELECT DISTINCT estacion, magnitud, "timestamp", created_at,
         CASE WHEN NOT isnan(y_real) THEN y_real END AS y_real, CASE WHEN NOT isnan(y_pred) THEN y_pred END AS y_pred
  FROM forecast_log
), past AS (
  SELECT r.estacion, r.magnitud, r.created_at, list_sort(list(e.y_real - e.y_pred)) AS errors
  FROM (SELECT DISTINCT estacion, magnitud, created_at FROM forecasts) r
  JOIN forecasts e ON e.estacion = r.estacion AND e.magnitud = r.magnitud
    AND e.created_at < r.created_at AND e.created_at >= r.created_at - INTERVAL 30 DAYS
  WHERE e.y_real - e.y_pred IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 100
), ranges AS (
  SELECT f.*, f.y_pred + p.errors[(len(p.errors) + 19) // 20] AS lower, f.y_pred + p.errors[(19 * len(p.errors) + 19) // 20] AS upper
  FROM forecasts f LEFT JOIN past p USING (estacion, magnitud, created_at)
)
SELECT estacion, magnitud, "timestamp", created_at, y_real, y_pred, lower, upper,
       CASE WHEN y_real IS NOT NULL AND lower IS NOT NULL THEN y_real BETWEEN lower AND upper END AS inside
FROM ranges
