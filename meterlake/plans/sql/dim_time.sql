SELECT strftime(date, '%Y%m%d%H%M')::BIGINT AS timeid, date,
       dayofmonth(date)::INTEGER AS dayofmonth, weekofyear(date)::INTEGER AS weekofyear,
       month(date)::INTEGER AS month, year(date)::INTEGER AS year,
       hour(date)::INTEGER AS hour, minute(date)::INTEGER AS minute
FROM (SELECT source_date + to_minutes(unnest(range(1440))) AS date FROM (SELECT DISTINCT source_date FROM trips))
