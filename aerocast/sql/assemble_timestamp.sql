SELECT ano, mes, dia, CAST(h.hora AS INTEGER) AS hora, CAST(TRY_CAST(printf('%04d-%02d-%02d', ano, mes, dia) AS DATE) AS TIMESTAMP) + to_hours(h.hora) AS "timestamp"
FROM (SELECT DISTINCT ano, mes, dia FROM air_measurements) CROSS JOIN range(1, 25) h(hora)
