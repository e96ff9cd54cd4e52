SELECT estacion, magnitud, "timestamp", created_at, y_real, y_pred, abs(y_real - y_pred) AS error
FROM forecast_log
