SELECT CAST(y.year AS INTEGER) AS year, CAST(count(a.ano) AS BIGINT) AS air_rows
FROM range(2025, 2027) y(year) LEFT JOIN air_measurements a ON a.ano = y.year
GROUP BY y.year
