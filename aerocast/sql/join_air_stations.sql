SELECT a.snapshot, a.estacion, a.magnitud, a.ano, a.mes, a.dia, s.estacion AS nom_estacion,
       s.altitud, s.longitud, s.latitud
FROM air_measurements a LEFT JOIN air_stations s ON a.estacion = s.codigo_corto
