SELECT max(snapshot) AS snapshot FROM (
  SELECT snapshot FROM air_measurements INTERSECT SELECT snapshot FROM weather_feed
  INTERSECT SELECT snapshot FROM traffic_readings
)
