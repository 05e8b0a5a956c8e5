SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       strftime(tpep_pickup_datetime, '%Y%m%d%H%M')::BIGINT AS tpep_pickup_datetime_minute,
       strftime(tpep_dropoff_datetime, '%Y%m%d%H%M')::BIGINT AS tpep_dropoff_datetime_minute
FROM trips
