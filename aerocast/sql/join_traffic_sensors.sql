SELECT r.snapshot, r.fecha_hora, r.idelem, s.id, s.cod_cent, r.intensidad, r.ocupacion, r.carga,
       s.longitud, s.latitud
FROM traffic_readings r
LEFT JOIN (SELECT DISTINCT id, cod_cent, longitud, latitud FROM traffic_sensors) s ON r.idelem = s.id
