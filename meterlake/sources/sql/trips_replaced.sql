SELECT * FROM trips_newer
