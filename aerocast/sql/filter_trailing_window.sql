SELECT * FROM forecast_log WHERE "timestamp" >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 7 DAY
