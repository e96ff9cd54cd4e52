SELECT "timestamp", CAST(hour("timestamp") AS INTEGER) AS hour, CAST(day("timestamp") AS INTEGER) AS day,
       CAST(month("timestamp") AS INTEGER) AS month, CAST(year("timestamp") AS INTEGER) AS year,
       CAST(isodow("timestamp") - 1 AS INTEGER) AS day_of_week,
       CASE WHEN isodow("timestamp") - 1 >= 5 THEN 1 ELSE 0 END AS weekend
FROM (SELECT DISTINCT "timestamp" FROM forecast_log)
