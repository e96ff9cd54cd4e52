SELECT codigo_corto, estacion, altitud, longitud, latitud FROM weather_stations
WHERE vv_81 = 'X' AND dv_82 = 'X' AND t_83 = 'X' AND hr_86 = 'X' AND pb_87 = 'X' AND p_89 = 'X'
