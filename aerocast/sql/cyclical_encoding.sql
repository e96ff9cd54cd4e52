SELECT "timestamp",
       sin(2 * pi() * hour("timestamp") / 24) AS hour_sin, cos(2 * pi() * hour("timestamp") / 24) AS hour_cos,
       sin(2 * pi() * month("timestamp") / 12) AS month_sin, cos(2 * pi() * month("timestamp") / 12) AS month_cos,
       sin(2 * pi() * (isodow("timestamp") - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow("timestamp") - 1) / 7) AS dow_cos
FROM (SELECT DISTINCT "timestamp" FROM forecast_log)
