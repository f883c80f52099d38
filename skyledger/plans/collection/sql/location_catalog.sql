SELECT name, lat, lon FROM locations
