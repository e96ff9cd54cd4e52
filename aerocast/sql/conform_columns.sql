SELECT codigo_corto, estacion AS nom_estacion, altitud, longitud, latitud FROM air_stations
