SELECT estacion, magnitud, "timestamp", created_at, y_real, y_pred FROM (
  SELECT *, row_number() OVER (PARTITION BY estacion, magnitud, "timestamp"
             ORDER BY created_at DESC, y_pred DESC NULLS LAST, y_real DESC NULLS LAST) AS rk
  FROM forecast_log
) WHERE rk = 1
