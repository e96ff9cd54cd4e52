SELECT s.estacion, coalesce(l.nombre, '') AS station_name, l.estacion IS NOT NULL AS on_map,
       l.latitud, l.longitud
FROM (SELECT DISTINCT estacion FROM forecast_log) s LEFT JOIN station_labels l ON s.estacion = l.estacion
