SELECT DISTINCT estacion FROM air_measurements WHERE magnitud = 12
